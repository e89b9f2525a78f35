-- number_split_select: the expected result, stated in DuckDB SQL over the landing tables.
WITH v AS (
    SELECT seq, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS number
    FROM (SELECT seq, regexp_replace(value, '\r$', '') AS line FROM number_lines)
)
SELECT seq, number, CASE WHEN number % 2 = 0 THEN 'even' ELSE 'odd' END AS label FROM v WHERE number IS NOT NULL
