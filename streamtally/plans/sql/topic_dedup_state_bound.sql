-- topic_dedup_state_bound: the expected result, stated in DuckDB SQL over the landing tables.
SELECT "partition", count(*) AS records, count(*) FILTER (times > 1) AS redelivered, max(delay) AS bound_us
FROM (
    SELECT "partition", "offset", count(*) AS times, epoch_us(max(delivered_at)) - epoch_us(min(delivered_at)) AS delay
    FROM topic_deliveries GROUP BY ALL
)
GROUP BY "partition"
