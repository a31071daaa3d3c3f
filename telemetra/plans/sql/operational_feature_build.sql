WITH logs AS (SELECT vehicle_id, timestamp, coalesce(event_type, 'unknown') AS event_type, duration_seconds, location, speed,
       fuel_consumption, driver_id, route_id, weather_condition, road_condition, notes
FROM (SELECT DISTINCT * FROM operational_logs WHERE timestamp IS NOT NULL))
SELECT *, CAST(timestamp AS DATE) AS log_date,
  count(*) FILTER (WHERE event_type = 'start') OVER d AS event_count_start, count(*) FILTER (WHERE event_type = 'stop') OVER d AS event_count_stop,
  count(*) FILTER (WHERE event_type = 'idle') OVER d AS event_count_idle, count(*) FILTER (WHERE event_type = 'acceleration') OVER d AS event_count_acceleration,
  count(*) FILTER (WHERE event_type = 'braking') OVER d AS event_count_braking, count(*) FILTER (WHERE event_type = 'turn') OVER d AS event_count_turn,
  avg(speed) OVER d AS avg_speed, max(speed) OVER d AS max_speed, min(speed) OVER d AS min_speed, stddev_samp(speed) OVER d AS speed_std,
  sum(duration_seconds) OVER d AS total_duration, fuel_consumption / (speed + 1) AS fuel_efficiency
FROM logs WINDOW d AS (PARTITION BY vehicle_id, CAST(timestamp AS DATE))
