WITH s AS (SELECT DISTINCT subscriber_id, vehicle_id FROM alert_subscriptions)
SELECT a.alert_id, s.subscriber_id, 'vehicle' AS channel FROM fleet_alerts a JOIN s ON a.vehicle_id = s.vehicle_id
UNION ALL
SELECT a.alert_id, s.subscriber_id, 'all' FROM fleet_alerts a CROSS JOIN (SELECT DISTINCT subscriber_id FROM s WHERE vehicle_id IS NULL) s
