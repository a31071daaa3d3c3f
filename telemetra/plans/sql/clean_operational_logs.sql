SELECT vehicle_id, timestamp, coalesce(event_type, 'unknown') AS event_type, duration_seconds, location, speed,
       fuel_consumption, driver_id, route_id, weather_condition, road_condition, notes
FROM (SELECT DISTINCT * FROM operational_logs WHERE timestamp IS NOT NULL)
