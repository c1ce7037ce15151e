-- Offer/log pairs of 2024-03-10 with element 10 - level of the log row's score vector.
SELECT o.id, o.coupon, l.log_id,
       CASE WHEN 10 - o.coupon >= 0 THEN l.scores[10 - o.coupon + 1] END AS score
FROM coupon_offers o
JOIN (SELECT log_id, TRY_CAST(trim(param['id']) AS BIGINT) AS id,
             list_transform(TRY_CAST(json_extract(CASE WHEN json_valid(param['predict_value'])
                                                       THEN param['predict_value'] END,
                                                  '$.concatenate') AS VARCHAR[]),
                            lambda x: TRY_CAST(x AS DOUBLE)) AS scores
      FROM model_log
      WHERE year = '2024' AND month = '03' AND day = '10'
        AND regexp_full_match(trim(param['id']), '[+-]?[0-9]+')) l ON o.id = l.id
WHERE o.dt = '2024-03-10' AND o.coupon BETWEEN 4 AND 10
