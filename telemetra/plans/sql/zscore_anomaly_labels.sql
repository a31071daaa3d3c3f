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
s AS (SELECT avg(engine_temp) m1, stddev_samp(engine_temp) s1, avg(vibration_level) m2, stddev_samp(vibration_level) s2,
             avg(oil_pressure) m3, stddev_samp(oil_pressure) s3, avg(rpm) m4, stddev_samp(rpm) s4 FROM series),
z AS (SELECT ingest_seq, greatest(abs(engine_temp - m1) / (s1 + 1e-8), abs(vibration_level - m2) / (s2 + 1e-8),
                                  abs(oil_pressure - m3) / (s3 + 1e-8), abs(rpm - m4) / (s4 + 1e-8)) AS max_z
      FROM series, s)
SELECT ingest_seq, max_z, CASE WHEN max_z > 3 THEN 1 ELSE 0 END AS is_anomaly, max_z / 3 AS anomaly_score FROM z
