-- Presence flags of the serving table's nullable fields.
SELECT serve_id, CAST(gender IS NOT NULL AS INTEGER) AS has_gender,
       CAST(user_age IS NOT NULL AS INTEGER) AS has_age,
       CAST(city_name IS NOT NULL AS INTEGER) AS has_city,
       CAST(avg_amt IS NOT NULL AS INTEGER) AS has_amount
FROM online_profile
