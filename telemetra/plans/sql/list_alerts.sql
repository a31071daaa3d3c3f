WITH t AS (SELECT * FROM fleet_alerts WHERE vehicle_id = 'VEH-0000042' AND severity = 'high'
           ORDER BY created_at DESC, alert_id LIMIT 100)
SELECT alert_id, CAST(row_number() OVER (ORDER BY created_at DESC, alert_id) AS INTEGER) AS position, created_at, message,
       count(*) OVER () AS total_count, count(*) FILTER (WHERE NOT acknowledged) OVER () AS unread_count FROM t
