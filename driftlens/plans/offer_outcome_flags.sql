-- Every offer of 2024-03-10 with fin 1 when a redeemed outcome of that id and day exists.
SELECT o.id, o.coupon, o.offered_at,
       CAST(CASE WHEN p.id IS NULL THEN 0 ELSE 1 END AS BIGINT) AS fin
FROM coupon_offers o
LEFT JOIN (SELECT DISTINCT id FROM redemptions WHERE dt = '2024-03-10' AND fin = 1) p ON p.id = o.id
WHERE o.dt = '2024-03-10'
