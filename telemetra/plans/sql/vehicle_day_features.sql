WITH readings AS (
  SELECT DISTINCT * EXCLUDE (received_at, ingest_seq) REPLACE (
    CASE WHEN lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan' THEN NULL ELSE vibration_level END AS vibration_level)
  FROM sensor_readings),
logs AS (SELECT vehicle_id, CAST(timestamp AS DATE) AS d, speed, duration_seconds FROM (SELECT DISTINCT * FROM operational_logs WHERE timestamp IS NOT NULL)),
service AS (
  SELECT vehicle_id, CAST(date AS DATE) AS d, coalesce(nullif(failure_type, ''), 'unknown') <> 'unknown' AS failure
  FROM (SELECT DISTINCT * FROM maintenance_records WHERE vehicle_id IS NOT NULL AND trim(vehicle_id) <> '' AND date IS NOT NULL)),
day AS (
  SELECT vehicle_id, CAST(timestamp AS DATE) AS reading_date, count(*) AS reading_count, avg(engine_temp) AS avg_engine_temp,
    avg(vibration_level) AS avg_vibration_level, avg(oil_pressure) AS avg_oil_pressure, avg(rpm) AS avg_rpm, avg(mileage) AS avg_mileage,
    avg(battery_voltage) AS avg_battery_voltage, avg(brake_wear) AS avg_brake_wear, avg(ambient_temp) AS avg_ambient_temp,
    avg(load_weight) AS avg_load_weight
  FROM readings GROUP BY ALL),
use AS (SELECT vehicle_id, d, count(*) AS log_count, sum(coalesce(speed * duration_seconds / 3600.0, 0.0)) AS distance_km FROM logs GROUP BY ALL)
SELECT day.*, coalesce(log_count, 0) AS log_count, coalesce(distance_km, 0.0) AS distance_km,
  reading_date - (SELECT max(s.d) FROM service s WHERE s.vehicle_id = day.vehicle_id AND s.d <= reading_date) AS days_since_last_maintenance,
  (SELECT count(*) FROM service s WHERE s.vehicle_id = day.vehicle_id AND s.d <= reading_date AND s.failure) AS failure_count,
  CASE WHEN EXISTS (SELECT 1 FROM service s WHERE s.vehicle_id = day.vehicle_id AND s.failure AND s.d BETWEEN reading_date + 1 AND reading_date + 30) THEN 1
       WHEN reading_date + 30 <= (SELECT max(d) FROM service) THEN 0 END AS fails_within_30_days
FROM day LEFT JOIN use ON use.vehicle_id = day.vehicle_id AND use.d = day.reading_date
