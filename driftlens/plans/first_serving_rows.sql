-- The first 100 serving rows by time, then serve id.
SELECT CAST(row_number() OVER (ORDER BY served_at, serve_id) AS INTEGER) AS position, serve_id, served_at
FROM online_profile ORDER BY served_at, serve_id LIMIT 100
