-- Third comma-separated field of each exported line and its 32-bit integer value.
WITH f AS (
    SELECT file_name, line_no, string_split(value, ',')[3] AS field FROM delimited_lines
)
SELECT file_name, line_no, field,
       CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN TRY_CAST(field AS INTEGER) END AS amount
FROM f
