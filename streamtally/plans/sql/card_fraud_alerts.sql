-- card_fraud_alerts: the expected result, stated in DuckDB SQL over the landing tables.
WITH txn_lines AS (
    SELECT seq, arrived_at, regexp_replace(value, '\r$', '') AS line FROM txn_feed
), txn_split AS (
    SELECT seq, arrived_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM txn_lines
), txn_all AS (
    SELECT seq, arrived_at, line, f,
        f[1] AS txn_id,
        CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN timezone('UTC', try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) END AS txn_time,
        f[3] AS city, f[4] AS customer_id, f[5] AS account, f[6] AS card_id,
        CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS amount,
        line AS raw
    FROM txn_split
), txn AS (
    SELECT seq, arrived_at, txn_id, txn_time, city, customer_id, account, card_id, amount, raw
    FROM txn_all WHERE line <> '' AND len(f) >= 6
),
wl AS (
    SELECT seq, arrived_at, f[1] AS customer_id, f[2] AS account FROM (
        SELECT seq, arrived_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM (SELECT seq, arrived_at, regexp_replace(value, '\r$', '') AS line FROM watchlist_feed))
    WHERE line <> '' AND len(f) >= 2
),
lc AS (
    SELECT seq, arrived_at, f[1] AS card_id,
        CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN timezone('UTC', try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) END AS reported_at,
        f[3] AS holder_name, f[4] AS status FROM (
        SELECT seq, arrived_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM (SELECT seq, arrived_at, regexp_replace(value, '\r$', '') AS line FROM lost_card_feed))
    WHERE line <> '' AND len(f) >= 4
),
wtx AS (
    SELECT *, to_timestamp((epoch_us(arrived_at) // 10000000 * 10)::DOUBLE) AS window_start FROM txn WHERE arrived_at IS NOT NULL
), marks AS (
    SELECT *,
        sum(CASE WHEN prev IS NOT NULL AND prev <> '' AND lower(city) <> prev THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id, window_start ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS changes
    FROM (SELECT *, lag(lower(city)) OVER (PARTITION BY customer_id, window_start ORDER BY seq) AS prev FROM wtx)
),
alerts AS (
    SELECT 'watchlist' AS rule, customer_id, seq, raw, NULL::TIMESTAMPTZ AS window_start, NULL::BIGINT AS txn_count, arrived_at
    FROM txn WHERE customer_id IN (SELECT customer_id FROM wl)
    UNION ALL
    SELECT 'lost_card', customer_id, seq, raw, NULL::TIMESTAMPTZ, NULL::BIGINT, arrived_at
    FROM txn WHERE card_id IN (SELECT card_id FROM lc)
    UNION ALL
    SELECT 'velocity', customer_id, min(seq), arg_min(raw, seq), window_start, count(*), arg_min(arrived_at, seq)
    FROM wtx GROUP BY customer_id, window_start HAVING count(*) > 10
    UNION ALL
    SELECT 'city_change', customer_id, seq, raw, window_start, NULL::BIGINT, arrived_at FROM marks WHERE changes >= 2
)
SELECT rule, customer_id, seq, raw, window_start, txn_count FROM alerts
