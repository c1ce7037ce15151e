-- Full outer join of offline users and serving rows on user id.
SELECT o.user_id, s.serve_id, o.age, s.user_age
FROM offline_profile o FULL JOIN online_profile s ON s.uid = o.user_id
