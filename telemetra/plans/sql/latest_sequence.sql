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
r AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, ingest_seq DESC) AS k FROM series)
SELECT vehicle_id, arg_min(ingest_seq, k) AS last_ingest_seq, list([CAST(engine_temp AS DOUBLE), CAST(vibration_level AS DOUBLE), CAST(oil_pressure AS DOUBLE), CAST(rpm AS DOUBLE), CAST(battery_voltage AS DOUBLE), CAST(brake_wear AS DOUBLE)] ORDER BY k DESC) AS sequence
FROM r WHERE k <= 10 GROUP BY vehicle_id HAVING count(*) = 10
