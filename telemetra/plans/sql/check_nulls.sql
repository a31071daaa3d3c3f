SELECT 'vehicle_id' AS column_name, count(*) FILTER (WHERE vehicle_id IS NULL) AS null_count FROM sensor_readings
UNION ALL SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE timestamp IS NULL) AS null_count FROM sensor_readings
UNION ALL SELECT 'engine_temp' AS column_name, count(*) FILTER (WHERE engine_temp IS NULL OR (lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan')) AS null_count FROM sensor_readings
UNION ALL SELECT 'vibration_level' AS column_name, count(*) FILTER (WHERE vibration_level IS NULL OR (lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan')) AS null_count FROM sensor_readings
UNION ALL SELECT 'oil_pressure' AS column_name, count(*) FILTER (WHERE oil_pressure IS NULL OR (lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan')) AS null_count FROM sensor_readings
UNION ALL SELECT 'rpm' AS column_name, count(*) FILTER (WHERE rpm IS NULL) AS null_count FROM sensor_readings
UNION ALL SELECT 'mileage' AS column_name, count(*) FILTER (WHERE mileage IS NULL OR (lower(CAST(mileage AS VARCHAR)) LIKE '%nan')) AS null_count FROM sensor_readings
UNION ALL SELECT 'battery_voltage' AS column_name, count(*) FILTER (WHERE battery_voltage IS NULL OR (lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan')) AS null_count FROM sensor_readings
UNION ALL SELECT 'brake_wear' AS column_name, count(*) FILTER (WHERE brake_wear IS NULL OR (lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan')) AS null_count FROM sensor_readings
UNION ALL SELECT 'tire_pressure' AS column_name, count(*) FILTER (WHERE tire_pressure IS NULL) AS null_count FROM sensor_readings
UNION ALL SELECT 'ambient_temp' AS column_name, count(*) FILTER (WHERE ambient_temp IS NULL OR (lower(CAST(ambient_temp AS VARCHAR)) LIKE '%nan')) AS null_count FROM sensor_readings
UNION ALL SELECT 'load_weight' AS column_name, count(*) FILTER (WHERE load_weight IS NULL OR (lower(CAST(load_weight AS VARCHAR)) LIKE '%nan')) AS null_count FROM sensor_readings
UNION ALL SELECT 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS null_count FROM sensor_readings
UNION ALL SELECT 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS null_count FROM sensor_readings
