-- city_change_alerts_event_time: the expected result, stated in DuckDB SQL over the landing tables.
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
wtx AS (
    SELECT *, to_timestamp((epoch_us(txn_time) // 10000000 * 10)::DOUBLE) AS window_start FROM txn WHERE txn_time IS NOT NULL
), marks AS (
    SELECT *,
        sum(CASE WHEN prev IS NOT NULL AND prev <> '' AND lower(city) <> prev THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id, window_start ORDER BY txn_time, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS changes
    FROM (SELECT *, lag(lower(city)) OVER (PARTITION BY customer_id, window_start ORDER BY txn_time, seq) AS prev FROM wtx)
)
SELECT customer_id, window_start, seq, raw FROM marks WHERE changes >= 2
