-- Outcome rows with NULL fin replaced by 0.
SELECT id, coalesce(fin, 0) AS fin, dt, recorded_at FROM redemptions
