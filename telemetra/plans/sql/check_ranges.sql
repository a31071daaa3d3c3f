SELECT 'engine_temp' AS column_name, 0.0 AS min_value, 200.0 AS max_value, count(*) FILTER (WHERE NOT (lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan') AND engine_temp NOT BETWEEN 0 AND 200) AS violations FROM sensor_readings
UNION ALL SELECT 'vibration_level', 0.0, 50.0, count(*) FILTER (WHERE NOT (lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan') AND vibration_level NOT BETWEEN 0 AND 50) FROM sensor_readings
UNION ALL SELECT 'oil_pressure', 0.0, 100.0, count(*) FILTER (WHERE NOT (lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan') AND oil_pressure NOT BETWEEN 0 AND 100) FROM sensor_readings
UNION ALL SELECT 'rpm', 0.0, 10000.0, count(*) FILTER (WHERE rpm NOT BETWEEN 0 AND 10000) FROM sensor_readings
UNION ALL SELECT 'battery_voltage', 0.0, 20.0, count(*) FILTER (WHERE NOT (lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan') AND battery_voltage NOT BETWEEN 0 AND 20) FROM sensor_readings
UNION ALL SELECT 'brake_wear', 0.0, 100.0, count(*) FILTER (WHERE NOT (lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan') AND brake_wear NOT BETWEEN 0 AND 100) FROM sensor_readings
UNION ALL SELECT 'load_weight', 0.0, 10000.0, count(*) FILTER (WHERE NOT (lower(CAST(load_weight AS VARCHAR)) LIKE '%nan') AND load_weight NOT BETWEEN 0 AND 10000) FROM sensor_readings
