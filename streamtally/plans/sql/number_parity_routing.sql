-- number_parity_routing: the expected result, stated in DuckDB SQL over the landing tables.
WITH n AS (
    SELECT seq, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM (SELECT seq, regexp_replace(value, '\r$', '') AS line FROM number_lines)
), v AS (SELECT seq, line, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS x FROM n)
SELECT seq, line, CASE WHEN x % 2 = 0 THEN 'even' WHEN x IS NOT NULL THEN 'odd' ELSE 'invalid' END AS route FROM v
