-- Per offer day, in-range offers with and without a redeemed outcome.
SELECT o.dt, count(*) FILTER (WHERE o.coupon BETWEEN 4 AND 10 AND p.id IS NOT NULL) AS positives,
       count(*) FILTER (WHERE o.coupon BETWEEN 4 AND 10 AND p.id IS NULL) AS negatives
FROM coupon_offers o
LEFT JOIN (SELECT DISTINCT dt, id FROM redemptions WHERE fin = 1) p ON p.id = o.id AND p.dt = o.dt
GROUP BY o.dt
