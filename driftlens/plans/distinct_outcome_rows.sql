-- Outcome rows without exact repeats.
SELECT DISTINCT id, fin, dt, recorded_at FROM redemptions
