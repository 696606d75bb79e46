SELECT event_id, any_value(detail.object.key) AS object_key, CAST(count(*) AS BIGINT) AS deliveries
FROM object_events GROUP BY event_id HAVING count(*) > 1
