WITH logs AS (SELECT vehicle_id, timestamp, coalesce(event_type, 'unknown') AS event_type, duration_seconds, location, speed,
       fuel_consumption, driver_id, route_id, weather_condition, road_condition, notes
FROM (SELECT DISTINCT * FROM operational_logs WHERE timestamp IS NOT NULL)),
w AS (SELECT * FROM logs WHERE timestamp >= TIMESTAMP '2025-05-02 00:00:00' AND timestamp <= TIMESTAMP '2025-06-01 00:00:00'),
e AS (SELECT vehicle_id, event_type, count(*) AS n FROM w GROUP BY 1, 2),
m AS (SELECT vehicle_id, map(list(event_type ORDER BY event_type), list(n ORDER BY event_type)) AS event_counts FROM e GROUP BY 1)
SELECT w.vehicle_id, 30 AS period_days, sum(coalesce(speed * duration_seconds / 3600, 0.0)) AS total_distance_km,
  sum(coalesce(fuel_consumption, 0.0)) AS total_fuel_liters, sum(duration_seconds) / 3600 AS total_operating_hours,
  sum(coalesce(speed * duration_seconds / 3600, 0.0)) / 30 AS average_daily_distance, any_value(m.event_counts) AS event_counts,
  count(*) AS log_entries_count
FROM w JOIN m ON w.vehicle_id = m.vehicle_id GROUP BY w.vehicle_id
