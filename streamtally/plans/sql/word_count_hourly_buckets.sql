-- word_count_hourly_buckets: the expected result, stated in DuckDB SQL over the landing tables.
WITH rec AS (SELECT partition, "offset", any_value(ts) AS ts, any_value(key) AS key, any_value(value) AS value
    FROM topic_records GROUP BY partition, "offset")
SELECT strftime(timezone('UTC', ts), '%Y-%m-%d--%H') AS bucket, word, count(*) AS n
FROM (SELECT ts, unnest(list_filter(regexp_split_to_array(value, '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
      FROM rec WHERE value IS NOT NULL) GROUP BY ALL
