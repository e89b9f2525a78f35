-- prefix_line_count: the expected result, stated in DuckDB SQL over the landing tables.
WITH nl AS (SELECT line_no, regexp_replace(value, '\r$', '') AS line FROM name_lines), kept AS (SELECT * FROM nl WHERE starts_with(line, 'N'))
SELECT line, count(*) AS n FROM kept GROUP BY line
