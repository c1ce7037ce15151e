-- Log rows filed under the 2024-03-07 partition.
SELECT log_id, user_id, logged_at, param FROM model_log
WHERE year = '2024' AND month = '03' AND day = '07'
