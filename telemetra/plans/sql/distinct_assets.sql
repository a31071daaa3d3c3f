SELECT vehicle_id, count(*) AS reading_count, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM sensor_readings GROUP BY vehicle_id
