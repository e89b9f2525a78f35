-- ingest_keyed_values: the expected result, stated in DuckDB SQL over the landing tables.
WITH kv AS (
    SELECT seq, key, val FROM (
        SELECT seq, line, f,
            CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS key,
            CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS val
        FROM (SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
              FROM (SELECT seq, regexp_replace(value, '\r$', '') AS line FROM keyed_value_lines)))
    WHERE line <> '' AND len(f) >= 2 AND key IS NOT NULL AND val IS NOT NULL
), blk AS (
    SELECT key, val, seq, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 10 AS block FROM kv
)
SELECT seq, key, val FROM kv
