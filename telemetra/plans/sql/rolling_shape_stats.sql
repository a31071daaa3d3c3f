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
          battery_voltage, brake_wear, tire_pressure, ambient_temp, load_weight ORDER BY ingest_seq) = 1)
SELECT ingest_seq, CASE WHEN count(engine_temp) OVER w5 >= 3 THEN CASE WHEN min(engine_temp) OVER w5 = max(engine_temp) OVER w5 THEN 0.0 ELSE skewness(engine_temp) OVER w5 END END AS engine_temp_skew_5, CASE WHEN count(*) OVER w5 <= 2 THEN 0.0 WHEN count(*) OVER w5 = count(engine_temp) OVER w5 AND min(engine_temp) OVER w5 <> max(engine_temp) OVER w5 THEN kurtosis_pop(engine_temp) OVER w5 END AS engine_temp_kurt_5, CASE WHEN count(engine_temp) OVER w10 >= 3 THEN CASE WHEN min(engine_temp) OVER w10 = max(engine_temp) OVER w10 THEN 0.0 ELSE skewness(engine_temp) OVER w10 END END AS engine_temp_skew_10, CASE WHEN count(*) OVER w10 <= 2 THEN 0.0 WHEN count(*) OVER w10 = count(engine_temp) OVER w10 AND min(engine_temp) OVER w10 <> max(engine_temp) OVER w10 THEN kurtosis_pop(engine_temp) OVER w10 END AS engine_temp_kurt_10, CASE WHEN count(engine_temp) OVER w30 >= 3 THEN CASE WHEN min(engine_temp) OVER w30 = max(engine_temp) OVER w30 THEN 0.0 ELSE skewness(engine_temp) OVER w30 END END AS engine_temp_skew_30, CASE WHEN count(*) OVER w30 <= 2 THEN 0.0 WHEN count(*) OVER w30 = count(engine_temp) OVER w30 AND min(engine_temp) OVER w30 <> max(engine_temp) OVER w30 THEN kurtosis_pop(engine_temp) OVER w30 END AS engine_temp_kurt_30, CASE WHEN count(engine_temp) OVER w60 >= 3 THEN CASE WHEN min(engine_temp) OVER w60 = max(engine_temp) OVER w60 THEN 0.0 ELSE skewness(engine_temp) OVER w60 END END AS engine_temp_skew_60, CASE WHEN count(*) OVER w60 <= 2 THEN 0.0 WHEN count(*) OVER w60 = count(engine_temp) OVER w60 AND min(engine_temp) OVER w60 <> max(engine_temp) OVER w60 THEN kurtosis_pop(engine_temp) OVER w60 END AS engine_temp_kurt_60, CASE WHEN count(vibration_level) OVER w5 >= 3 THEN CASE WHEN min(vibration_level) OVER w5 = max(vibration_level) OVER w5 THEN 0.0 ELSE skewness(vibration_level) OVER w5 END END AS vibration_level_skew_5, CASE WHEN count(*) OVER w5 <= 2 THEN 0.0 WHEN count(*) OVER w5 = count(vibration_level) OVER w5 AND min(vibration_level) OVER w5 <> max(vibration_level) OVER w5 THEN kurtosis_pop(vibration_level) OVER w5 END AS vibration_level_kurt_5, CASE WHEN count(vibration_level) OVER w10 >= 3 THEN CASE WHEN min(vibration_level) OVER w10 = max(vibration_level) OVER w10 THEN 0.0 ELSE skewness(vibration_level) OVER w10 END END AS vibration_level_skew_10, CASE WHEN count(*) OVER w10 <= 2 THEN 0.0 WHEN count(*) OVER w10 = count(vibration_level) OVER w10 AND min(vibration_level) OVER w10 <> max(vibration_level) OVER w10 THEN kurtosis_pop(vibration_level) OVER w10 END AS vibration_level_kurt_10, CASE WHEN count(vibration_level) OVER w30 >= 3 THEN CASE WHEN min(vibration_level) OVER w30 = max(vibration_level) OVER w30 THEN 0.0 ELSE skewness(vibration_level) OVER w30 END END AS vibration_level_skew_30, CASE WHEN count(*) OVER w30 <= 2 THEN 0.0 WHEN count(*) OVER w30 = count(vibration_level) OVER w30 AND min(vibration_level) OVER w30 <> max(vibration_level) OVER w30 THEN kurtosis_pop(vibration_level) OVER w30 END AS vibration_level_kurt_30, CASE WHEN count(vibration_level) OVER w60 >= 3 THEN CASE WHEN min(vibration_level) OVER w60 = max(vibration_level) OVER w60 THEN 0.0 ELSE skewness(vibration_level) OVER w60 END END AS vibration_level_skew_60, CASE WHEN count(*) OVER w60 <= 2 THEN 0.0 WHEN count(*) OVER w60 = count(vibration_level) OVER w60 AND min(vibration_level) OVER w60 <> max(vibration_level) OVER w60 THEN kurtosis_pop(vibration_level) OVER w60 END AS vibration_level_kurt_60, CASE WHEN count(oil_pressure) OVER w5 >= 3 THEN CASE WHEN min(oil_pressure) OVER w5 = max(oil_pressure) OVER w5 THEN 0.0 ELSE skewness(oil_pressure) OVER w5 END END AS oil_pressure_skew_5, CASE WHEN count(*) OVER w5 <= 2 THEN 0.0 WHEN count(*) OVER w5 = count(oil_pressure) OVER w5 AND min(oil_pressure) OVER w5 <> max(oil_pressure) OVER w5 THEN kurtosis_pop(oil_pressure) OVER w5 END AS oil_pressure_kurt_5, CASE WHEN count(oil_pressure) OVER w10 >= 3 THEN CASE WHEN min(oil_pressure) OVER w10 = max(oil_pressure) OVER w10 THEN 0.0 ELSE skewness(oil_pressure) OVER w10 END END AS oil_pressure_skew_10, CASE WHEN count(*) OVER w10 <= 2 THEN 0.0 WHEN count(*) OVER w10 = count(oil_pressure) OVER w10 AND min(oil_pressure) OVER w10 <> max(oil_pressure) OVER w10 THEN kurtosis_pop(oil_pressure) OVER w10 END AS oil_pressure_kurt_10, CASE WHEN count(oil_pressure) OVER w30 >= 3 THEN CASE WHEN min(oil_pressure) OVER w30 = max(oil_pressure) OVER w30 THEN 0.0 ELSE skewness(oil_pressure) OVER w30 END END AS oil_pressure_skew_30, CASE WHEN count(*) OVER w30 <= 2 THEN 0.0 WHEN count(*) OVER w30 = count(oil_pressure) OVER w30 AND min(oil_pressure) OVER w30 <> max(oil_pressure) OVER w30 THEN kurtosis_pop(oil_pressure) OVER w30 END AS oil_pressure_kurt_30, CASE WHEN count(oil_pressure) OVER w60 >= 3 THEN CASE WHEN min(oil_pressure) OVER w60 = max(oil_pressure) OVER w60 THEN 0.0 ELSE skewness(oil_pressure) OVER w60 END END AS oil_pressure_skew_60, CASE WHEN count(*) OVER w60 <= 2 THEN 0.0 WHEN count(*) OVER w60 = count(oil_pressure) OVER w60 AND min(oil_pressure) OVER w60 <> max(oil_pressure) OVER w60 THEN kurtosis_pop(oil_pressure) OVER w60 END AS oil_pressure_kurt_60, CASE WHEN count(rpm) OVER w5 >= 3 THEN CASE WHEN min(rpm) OVER w5 = max(rpm) OVER w5 THEN 0.0 ELSE skewness(rpm) OVER w5 END END AS rpm_skew_5, CASE WHEN count(*) OVER w5 <= 2 THEN 0.0 WHEN count(*) OVER w5 = count(rpm) OVER w5 AND min(rpm) OVER w5 <> max(rpm) OVER w5 THEN kurtosis_pop(rpm) OVER w5 END AS rpm_kurt_5, CASE WHEN count(rpm) OVER w10 >= 3 THEN CASE WHEN min(rpm) OVER w10 = max(rpm) OVER w10 THEN 0.0 ELSE skewness(rpm) OVER w10 END END AS rpm_skew_10, CASE WHEN count(*) OVER w10 <= 2 THEN 0.0 WHEN count(*) OVER w10 = count(rpm) OVER w10 AND min(rpm) OVER w10 <> max(rpm) OVER w10 THEN kurtosis_pop(rpm) OVER w10 END AS rpm_kurt_10, CASE WHEN count(rpm) OVER w30 >= 3 THEN CASE WHEN min(rpm) OVER w30 = max(rpm) OVER w30 THEN 0.0 ELSE skewness(rpm) OVER w30 END END AS rpm_skew_30, CASE WHEN count(*) OVER w30 <= 2 THEN 0.0 WHEN count(*) OVER w30 = count(rpm) OVER w30 AND min(rpm) OVER w30 <> max(rpm) OVER w30 THEN kurtosis_pop(rpm) OVER w30 END AS rpm_kurt_30, CASE WHEN count(rpm) OVER w60 >= 3 THEN CASE WHEN min(rpm) OVER w60 = max(rpm) OVER w60 THEN 0.0 ELSE skewness(rpm) OVER w60 END END AS rpm_skew_60, CASE WHEN count(*) OVER w60 <= 2 THEN 0.0 WHEN count(*) OVER w60 = count(rpm) OVER w60 AND min(rpm) OVER w60 <> max(rpm) OVER w60 THEN kurtosis_pop(rpm) OVER w60 END AS rpm_kurt_60 FROM series WINDOW w5 AS (PARTITION BY vehicle_id ORDER BY timestamp, ingest_seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), w10 AS (PARTITION BY vehicle_id ORDER BY timestamp, ingest_seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), w30 AS (PARTITION BY vehicle_id ORDER BY timestamp, ingest_seq ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), w60 AS (PARTITION BY vehicle_id ORDER BY timestamp, ingest_seq ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
