-- case_folded_word_count: the expected result, stated in DuckDB SQL over the landing tables.
WITH nl AS (SELECT line_no, regexp_replace(value, '\r$', '') AS line FROM name_lines), kept AS (SELECT * FROM nl WHERE starts_with(line, 'N'))
SELECT lower(word) AS word, count(*) AS n FROM (SELECT line_no, unnest(generate_series(1, len(w))) AS pos, unnest(w) AS word
    FROM (SELECT line_no, list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS w FROM nl)) GROUP BY 1
