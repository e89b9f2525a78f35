-- ingest_watchlist: the expected result, stated in DuckDB SQL over the landing tables.
WITH wl AS (
    SELECT seq, arrived_at, f[1] AS customer_id, f[2] AS account FROM (
        SELECT seq, arrived_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM (SELECT seq, arrived_at, regexp_replace(value, '\r$', '') AS line FROM watchlist_feed))
    WHERE line <> '' AND len(f) >= 2
)
SELECT seq, arrived_at, customer_id, account FROM wl
