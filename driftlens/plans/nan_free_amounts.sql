-- Offline amounts with NaN replaced by 0.
SELECT user_id, CASE WHEN CAST(avg_amount AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN 0.0 ELSE avg_amount END AS avg_amount FROM offline_profile
