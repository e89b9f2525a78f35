-- space_tokens: the expected result, stated in DuckDB SQL over the landing tables.
WITH rec AS (SELECT partition, "offset", any_value(ts) AS ts, any_value(key) AS key, any_value(value) AS value
    FROM topic_records GROUP BY partition, "offset")
SELECT partition, "offset", unnest(generate_series(1, len(t)))::INTEGER AS pos, unnest(t) AS token
FROM (SELECT partition, "offset",
        CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
      FROM rec WHERE value IS NOT NULL)
