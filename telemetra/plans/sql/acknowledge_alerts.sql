WITH r AS (SELECT alert_id, max(requested_at) AS at FROM alert_actions WHERE action = 'acknowledge' GROUP BY 1)
SELECT a.alert_id, vehicle_id, alert_type, severity, message, details,
       CASE WHEN r.at IS NOT NULL THEN true ELSE acknowledged END AS acknowledged, created_at,
       coalesce(r.at, acknowledged_at) AS acknowledged_at
FROM fleet_alerts a LEFT JOIN r ON a.alert_id = r.alert_id
