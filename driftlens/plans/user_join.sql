-- Offline and online rows of the same user.
SELECT o.user_id, s.serve_id, o.age, s.user_age
FROM offline_profile o JOIN online_profile s ON s.uid = o.user_id
