-- Count of every token over all text lines.
WITH t AS (
    SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word
    FROM text_lines WHERE NOT regexp_full_match(value, ' +')
)
SELECT word, count(*) AS count FROM t GROUP BY word
