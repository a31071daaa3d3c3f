WITH r AS (SELECT ingest_seq, CASE WHEN (lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan') THEN NULL ELSE engine_temp END AS engine_temp, CASE WHEN (lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan') THEN NULL ELSE vibration_level END AS vibration_level, CASE WHEN (lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan') THEN NULL ELSE oil_pressure END AS oil_pressure, rpm AS rpm, CASE WHEN (lower(CAST(mileage AS VARCHAR)) LIKE '%nan') THEN NULL ELSE mileage END AS mileage, CASE WHEN (lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan') THEN NULL ELSE battery_voltage END AS battery_voltage, CASE WHEN (lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan') THEN NULL ELSE brake_wear END AS brake_wear, CASE WHEN (lower(CAST(ambient_temp AS VARCHAR)) LIKE '%nan') THEN NULL ELSE ambient_temp END AS ambient_temp, CASE WHEN (lower(CAST(load_weight AS VARCHAR)) LIKE '%nan') THEN NULL ELSE load_weight END AS load_weight FROM sensor_readings),
m AS (SELECT median(engine_temp) AS m_engine_temp, median(vibration_level) AS m_vibration_level, median(oil_pressure) AS m_oil_pressure, median(rpm) AS m_rpm, median(mileage) AS m_mileage, median(battery_voltage) AS m_battery_voltage, median(brake_wear) AS m_brake_wear, median(ambient_temp) AS m_ambient_temp, median(load_weight) AS m_load_weight FROM r)
SELECT ingest_seq, coalesce(engine_temp, m_engine_temp) AS engine_temp, coalesce(vibration_level, m_vibration_level) AS vibration_level, coalesce(oil_pressure, m_oil_pressure) AS oil_pressure, coalesce(rpm, CAST(trunc(m_rpm) AS INTEGER)) AS rpm, coalesce(mileage, m_mileage) AS mileage, coalesce(battery_voltage, m_battery_voltage) AS battery_voltage, coalesce(brake_wear, m_brake_wear) AS brake_wear, coalesce(ambient_temp, m_ambient_temp) AS ambient_temp, coalesce(load_weight, m_load_weight) AS load_weight FROM r, m
