-- people_places_full_join_filled: the expected result, stated in DuckDB SQL over the landing tables.
WITH p AS (SELECT line_no, id, name FROM (SELECT line_no, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
        f[2] AS name, line, f
    FROM (SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
          FROM (SELECT line_no, regexp_replace(value, '\r$', '') AS line FROM person_lines))) WHERE line <> '' AND len(f) >= 2 AND id IS NOT NULL),
l AS (SELECT line_no, id, state FROM (SELECT line_no, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
        f[2] AS state, line, f
    FROM (SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
          FROM (SELECT line_no, regexp_replace(value, '\r$', '') AS line FROM location_lines))) WHERE line <> '' AND len(f) >= 2 AND id IS NOT NULL)
SELECT coalesce(p.id, l.id) AS id, CASE WHEN p.id IS NULL THEN 'NULL' ELSE p.name END AS name,
    CASE WHEN l.id IS NULL THEN 'NULL' ELSE l.state END AS state FROM p FULL OUTER JOIN l ON p.id = l.id
