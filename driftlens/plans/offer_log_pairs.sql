-- In-range offers of 2024-03-10 paired with that day's log rows of the same user.
SELECT o.id, o.coupon, l.log_id
FROM coupon_offers o
JOIN (SELECT log_id, TRY_CAST(trim(param['id']) AS BIGINT) AS id FROM model_log
      WHERE year = '2024' AND month = '03' AND day = '10'
        AND regexp_full_match(trim(param['id']), '[+-]?[0-9]+')) l ON o.id = l.id
WHERE o.dt = '2024-03-10' AND o.coupon BETWEEN 4 AND 10
