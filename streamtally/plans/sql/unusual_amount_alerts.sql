-- unusual_amount_alerts: the expected result, stated in DuckDB SQL over the landing tables.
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
), prior AS (
    SELECT customer_id, seq, raw, amount, count(*) OVER w AS prior_count, sum(amount) OVER w AS prior_sum
    FROM txn WHERE amount IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, seq, raw, amount, prior_count, prior_sum::DOUBLE / prior_count AS prior_mean
FROM prior WHERE prior_count >= 10 AND amount::HUGEINT * prior_count > 10 * prior_sum
