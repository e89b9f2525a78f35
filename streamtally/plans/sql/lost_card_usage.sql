-- lost_card_usage: the expected result, stated in DuckDB SQL over the landing tables.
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
lc AS (
    SELECT seq, arrived_at, f[1] AS card_id,
        CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN timezone('UTC', try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) END AS reported_at,
        f[3] AS holder_name, f[4] AS status FROM (
        SELECT seq, arrived_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM (SELECT seq, arrived_at, regexp_replace(value, '\r$', '') AS line FROM lost_card_feed))
    WHERE line <> '' AND len(f) >= 4
)
SELECT t.card_id, count(*) AS txns, count(DISTINCT t.customer_id) AS customers, min(t.seq) AS first_seq,
    max(t.seq) AS last_seq,
    sum(CASE WHEN t.txn_time IS NOT NULL AND c.reported IS NOT NULL AND t.txn_time >= c.reported THEN 1 ELSE 0 END)::BIGINT AS after_report
FROM txn t JOIN (SELECT card_id, min(reported_at) AS reported FROM lc GROUP BY card_id) c ON t.card_id = c.card_id
GROUP BY t.card_id
