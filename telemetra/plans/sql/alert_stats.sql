SELECT 'total' AS dimension, 'all' AS value, count(*) AS alert_count FROM fleet_alerts
UNION ALL SELECT 'unread', 'all', count(*) FILTER (WHERE NOT acknowledged) FROM fleet_alerts
UNION ALL SELECT 'severity', severity, count(*) FROM fleet_alerts GROUP BY severity
UNION ALL SELECT 'type', alert_type, count(*) FROM fleet_alerts GROUP BY alert_type
UNION ALL SELECT 'vehicle', vehicle_id, count(*) FROM fleet_alerts GROUP BY vehicle_id
