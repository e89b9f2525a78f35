-- ingest_lost_cards: the expected result, stated in DuckDB SQL over the landing tables.
WITH lc AS (
    SELECT seq, arrived_at, f[1] AS card_id,
        CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN timezone('UTC', try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) END AS reported_at,
        f[3] AS holder_name, f[4] AS status FROM (
        SELECT seq, arrived_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM (SELECT seq, arrived_at, regexp_replace(value, '\r$', '') AS line FROM lost_card_feed))
    WHERE line <> '' AND len(f) >= 4
)
SELECT seq, arrived_at, card_id, reported_at, holder_name, status FROM lc
