-- The five largest integer amounts of non-blank exported lines.
WITH f AS (
    SELECT string_split(value, ',')[3] AS field FROM delimited_lines
    WHERE regexp_matches(value, '[^\x00-\x20]')
),
v AS (
    SELECT CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN TRY_CAST(field AS INTEGER) END AS value
    FROM f
)
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, value
FROM v WHERE value IS NOT NULL ORDER BY value DESC LIMIT 5
