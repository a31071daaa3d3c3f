WITH logs AS (SELECT vehicle_id, timestamp, coalesce(event_type, 'unknown') AS event_type, duration_seconds, location, speed,
       fuel_consumption, driver_id, route_id, weather_condition, road_condition, notes
FROM (SELECT DISTINCT * FROM operational_logs WHERE timestamp IS NOT NULL)),
t AS (SELECT *, date_trunc('week', timestamp) AS wk,
        lag(speed) OVER (PARTITION BY vehicle_id, date_trunc('week', timestamp) ORDER BY timestamp, speed ASC NULLS FIRST) AS prev FROM logs),
a AS (SELECT vehicle_id, wk, min(timestamp) AS start_time, max(timestamp) AS end_time,
        sum(coalesce(speed * duration_seconds / 3600, 0.0)) AS total_distance, coalesce(sum(duration_seconds), 0.0) AS total_duration,
        coalesce(max(speed), 0.0) AS max_speed, coalesce(sum(fuel_consumption), 0.0) AS fuel_used,
        coalesce(sum(CASE WHEN event_type = 'idle' THEN duration_seconds END), 0.0) AS idle_time,
        count(*) FILTER (WHERE speed IS NOT NULL AND speed < 5 AND speed <> 0) AS stops_count,
        count(*) FILTER (WHERE speed IS NOT NULL AND prev IS NOT NULL AND speed <> 0 AND prev <> 0 AND abs(speed - prev) > 30) AS harsh_events,
        count(*) FILTER (WHERE speed = 0) AS count_zero_speed FROM t GROUP BY vehicle_id, wk)
SELECT 'TRIP-' || vehicle_id || '-' || strftime(start_time, '%Y%m%d%H%M%S') AS trip_id, vehicle_id, start_time, end_time,
       total_distance, total_duration, CASE WHEN total_duration > 0 THEN total_distance / (total_duration / 3600) ELSE 0.0 END AS average_speed,
       max_speed, fuel_used, idle_time, stops_count, harsh_events, count_zero_speed, 0.0 AS route_efficiency FROM a
