-- list_alerts_missed: the expected result, stated in DuckDB SQL over the landing tables.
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
watch_keys AS (
    SELECT DISTINCT lower(regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS key FROM watchlist_feed
), card_keys AS (
    SELECT DISTINCT lower(regexp_replace(string_split(value, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS key FROM lost_card_feed
), keyed AS (
    SELECT *, lower(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS customer_key,
        lower(regexp_replace(card_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS card_key
    FROM txn
)
SELECT 'watchlist' AS rule, seq, customer_id, raw FROM keyed
WHERE customer_key <> '' AND customer_key IN (SELECT key FROM watch_keys) AND customer_id NOT IN (SELECT customer_id FROM wl)
UNION ALL
SELECT 'lost_card', seq, customer_id, raw FROM keyed
WHERE card_key <> '' AND card_key IN (SELECT key FROM card_keys) AND card_id NOT IN (SELECT card_id FROM lc)
