-- Serving rows with more than 10 orders.
SELECT serve_id, uid, orders_cnt FROM online_profile WHERE orders_cnt > 10
