-- Token rows of every text line (split at single spaces after trailing spaces are removed).
WITH t AS (
    SELECT file_name, line_no, string_split(rtrim(value, ' '), ' ') AS toks
    FROM text_lines WHERE NOT regexp_full_match(value, ' +')
)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) AS r(i)
