-- Adult flag (age at least 18) with an all-NULL double column.
SELECT user_id, age >= 18 AS adult, CAST(NULL AS DOUBLE) AS placeholder FROM offline_profile
