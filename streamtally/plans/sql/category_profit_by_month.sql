-- category_profit_by_month: the expected result, stated in DuckDB SQL over the landing tables.
WITH lines AS (
    SELECT regexp_replace(value, '\r$', '') AS line FROM profit_lines
), split AS (
    SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lines WHERE line <> ''
), dated AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(f[1], '%d-%m-%Y')::DATE END AS day,
        f[3] AS category, CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS profit
    FROM split WHERE len(f) >= 5
), totals AS (
    SELECT date_trunc('month', day)::DATE AS month, category, sum(profit)::BIGINT AS profit_total, count(*) AS record_count
    FROM dated WHERE day IS NOT NULL AND profit IS NOT NULL GROUP BY ALL
)
SELECT t.month, t.category, t.profit_total, t.record_count, y.profit_total AS profit_year_ago
FROM totals t LEFT JOIN totals y ON y.category = t.category AND y.month + INTERVAL 12 MONTH = t.month
