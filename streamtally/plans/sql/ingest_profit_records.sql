-- ingest_profit_records: the expected result, stated in DuckDB SQL over the landing tables.
WITH pr AS (
    SELECT seq, month, category, product, profit, 1 AS cnt FROM (
        SELECT seq, line, f, f[2] AS month, f[3] AS category, f[4] AS product,
            CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS profit
        FROM (SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
              FROM (SELECT seq, regexp_replace(value, '\r$', '') AS line FROM profit_lines)))
    WHERE line <> '' AND len(f) >= 5 AND profit IS NOT NULL
)
SELECT seq, month, category, product, profit, cnt FROM pr
