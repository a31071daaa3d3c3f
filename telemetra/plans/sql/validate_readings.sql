WITH r AS (
  SELECT ingest_seq, vehicle_id,
    CASE WHEN engine_temp IS NULL OR (lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan') OR engine_temp NOT BETWEEN 0 AND 200 THEN 'engine_temp'
         WHEN vibration_level IS NULL OR (lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan') OR vibration_level NOT BETWEEN 0 AND 50 THEN 'vibration_level'
         WHEN oil_pressure IS NULL OR (lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan') OR oil_pressure NOT BETWEEN 0 AND 100 THEN 'oil_pressure'
         WHEN rpm IS NULL OR rpm NOT BETWEEN 0 AND 10000 THEN 'rpm'
         WHEN battery_voltage IS NULL OR (lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan') OR battery_voltage NOT BETWEEN 0 AND 20 THEN 'battery_voltage'
         WHEN brake_wear IS NULL OR (lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan') OR brake_wear NOT BETWEEN 0 AND 100 THEN 'brake_wear'
    END AS reason
  FROM sensor_readings)
SELECT ingest_seq, vehicle_id, reason IS NULL AS is_valid, reason FROM r
