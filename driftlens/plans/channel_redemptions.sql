-- Offers and redeemed distinct ids per channel on 2024-03-10.
SELECT o.channel, count(*) AS offers,
       count(DISTINCT CASE WHEN r.id IS NOT NULL THEN o.id END) AS redeemed_ids
FROM coupon_offers o
LEFT JOIN (SELECT DISTINCT id, dt FROM redemptions WHERE fin = 1 AND dt = '2024-03-10') r
  ON o.id = r.id AND o.dt = r.dt
WHERE o.dt = '2024-03-10'
GROUP BY o.channel
