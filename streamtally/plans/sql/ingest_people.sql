-- ingest_people: the expected result, stated in DuckDB SQL over the landing tables.
WITH p AS (SELECT line_no, id, name FROM (SELECT line_no, CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS id,
        regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, line, f
    FROM (SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
          FROM (SELECT line_no, regexp_replace(value, '\r$', '') AS line FROM person_lines))) WHERE line <> '' AND len(f) >= 2 AND id IS NOT NULL),
l AS (SELECT line_no, id, state FROM (SELECT line_no, CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS id,
        regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, line, f
    FROM (SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
          FROM (SELECT line_no, regexp_replace(value, '\r$', '') AS line FROM location_lines))) WHERE line <> '' AND len(f) >= 2 AND id IS NOT NULL)
SELECT line_no, id, name FROM p
