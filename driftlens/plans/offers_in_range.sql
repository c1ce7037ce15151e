-- Offers of 2024-03-10 with a coupon level from 4 to 10.
SELECT id, coupon, dt, offered_at, channel FROM coupon_offers
WHERE dt = '2024-03-10' AND coupon BETWEEN 4 AND 10
