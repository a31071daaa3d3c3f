WITH series AS (
  SELECT vehicle_id, timestamp,
    CASE WHEN (lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan') THEN NULL ELSE engine_temp END AS engine_temp,
    CASE WHEN (lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan') THEN NULL ELSE vibration_level END AS vibration_level,
    CASE WHEN (lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan') THEN NULL ELSE oil_pressure END AS oil_pressure,
    rpm,
    CASE WHEN (lower(CAST(mileage AS VARCHAR)) LIKE '%nan') THEN NULL ELSE mileage END AS mileage,
    CASE WHEN (lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan') THEN NULL ELSE battery_voltage END AS battery_voltage,
    CASE WHEN (lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan') THEN NULL ELSE brake_wear END AS brake_wear,
    tire_pressure,
    CASE WHEN (lower(CAST(ambient_temp AS VARCHAR)) LIKE '%nan') THEN NULL ELSE ambient_temp END AS ambient_temp,
    CASE WHEN (lower(CAST(load_weight AS VARCHAR)) LIKE '%nan') THEN NULL ELSE load_weight END AS load_weight,
    received_at, ingest_seq
  FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp, engine_temp, vibration_level, oil_pressure, rpm, mileage,
          battery_voltage, brake_wear, tire_pressure, ambient_temp, load_weight ORDER BY ingest_seq) = 1),
r AS (SELECT ingest_seq, vehicle_id, timestamp, row_number() OVER w AS rn, coalesce(CAST(engine_temp AS DOUBLE) - lag(engine_temp) OVER w, 0.0) AS engine_temp_roc, coalesce(CAST(vibration_level AS DOUBLE) - lag(vibration_level) OVER w, 0.0) AS vibration_level_roc, coalesce(CAST(oil_pressure AS DOUBLE) - lag(oil_pressure) OVER w, 0.0) AS oil_pressure_roc, coalesce(CAST(rpm AS DOUBLE) - lag(rpm) OVER w, 0.0) AS rpm_roc, coalesce(CAST(battery_voltage AS DOUBLE) - lag(battery_voltage) OVER w, 0.0) AS battery_voltage_roc FROM series WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, ingest_seq))
SELECT ingest_seq, CASE WHEN rn = 1 THEN 0.0 ELSE engine_temp_roc END AS engine_temp_roc, CASE WHEN rn = 1 THEN 0.0 WHEN rn = 2 THEN engine_temp_roc ELSE engine_temp_roc - lag(engine_temp_roc) OVER w END AS engine_temp_acceleration, CASE WHEN rn = 1 THEN 0.0 ELSE vibration_level_roc END AS vibration_level_roc, CASE WHEN rn = 1 THEN 0.0 WHEN rn = 2 THEN vibration_level_roc ELSE vibration_level_roc - lag(vibration_level_roc) OVER w END AS vibration_level_acceleration, CASE WHEN rn = 1 THEN 0.0 ELSE oil_pressure_roc END AS oil_pressure_roc, CASE WHEN rn = 1 THEN 0.0 WHEN rn = 2 THEN oil_pressure_roc ELSE oil_pressure_roc - lag(oil_pressure_roc) OVER w END AS oil_pressure_acceleration, CASE WHEN rn = 1 THEN 0.0 ELSE rpm_roc END AS rpm_roc, CASE WHEN rn = 1 THEN 0.0 WHEN rn = 2 THEN rpm_roc ELSE rpm_roc - lag(rpm_roc) OVER w END AS rpm_acceleration, CASE WHEN rn = 1 THEN 0.0 ELSE battery_voltage_roc END AS battery_voltage_roc, CASE WHEN rn = 1 THEN 0.0 WHEN rn = 2 THEN battery_voltage_roc ELSE battery_voltage_roc - lag(battery_voltage_roc) OVER w END AS battery_voltage_acceleration FROM r WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, ingest_seq)
