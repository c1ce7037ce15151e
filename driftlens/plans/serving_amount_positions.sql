-- Serving rows numbered by amount, largest first, NULLs last, ties by serve id.
SELECT row_number() OVER (ORDER BY avg_amt DESC NULLS LAST, serve_id) AS position, serve_id, avg_amt
FROM online_profile
