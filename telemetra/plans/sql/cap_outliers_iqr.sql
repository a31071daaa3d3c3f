WITH r AS (SELECT ingest_seq, CASE WHEN (lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan') THEN NULL ELSE engine_temp END AS engine_temp, CASE WHEN (lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan') THEN NULL ELSE vibration_level END AS vibration_level, CASE WHEN (lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan') THEN NULL ELSE oil_pressure END AS oil_pressure, CASE WHEN (lower(CAST(mileage AS VARCHAR)) LIKE '%nan') THEN NULL ELSE mileage END AS mileage, CASE WHEN (lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan') THEN NULL ELSE battery_voltage END AS battery_voltage, CASE WHEN (lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan') THEN NULL ELSE brake_wear END AS brake_wear, CASE WHEN (lower(CAST(ambient_temp AS VARCHAR)) LIKE '%nan') THEN NULL ELSE ambient_temp END AS ambient_temp, CASE WHEN (lower(CAST(load_weight AS VARCHAR)) LIKE '%nan') THEN NULL ELSE load_weight END AS load_weight FROM sensor_readings),
q AS (SELECT quantile_cont(engine_temp, 0.25) AS a_engine_temp, quantile_cont(engine_temp, 0.75) AS b_engine_temp, quantile_cont(vibration_level, 0.25) AS a_vibration_level, quantile_cont(vibration_level, 0.75) AS b_vibration_level, quantile_cont(oil_pressure, 0.25) AS a_oil_pressure, quantile_cont(oil_pressure, 0.75) AS b_oil_pressure, quantile_cont(mileage, 0.25) AS a_mileage, quantile_cont(mileage, 0.75) AS b_mileage, quantile_cont(battery_voltage, 0.25) AS a_battery_voltage, quantile_cont(battery_voltage, 0.75) AS b_battery_voltage, quantile_cont(brake_wear, 0.25) AS a_brake_wear, quantile_cont(brake_wear, 0.75) AS b_brake_wear, quantile_cont(ambient_temp, 0.25) AS a_ambient_temp, quantile_cont(ambient_temp, 0.75) AS b_ambient_temp, quantile_cont(load_weight, 0.25) AS a_load_weight, quantile_cont(load_weight, 0.75) AS b_load_weight FROM r)
SELECT ingest_seq, CASE WHEN engine_temp < a_engine_temp - 1.5 * (b_engine_temp - a_engine_temp) THEN a_engine_temp - 1.5 * (b_engine_temp - a_engine_temp) WHEN engine_temp > b_engine_temp + 1.5 * (b_engine_temp - a_engine_temp) THEN b_engine_temp + 1.5 * (b_engine_temp - a_engine_temp) ELSE engine_temp END AS engine_temp, CASE WHEN vibration_level < a_vibration_level - 1.5 * (b_vibration_level - a_vibration_level) THEN a_vibration_level - 1.5 * (b_vibration_level - a_vibration_level) WHEN vibration_level > b_vibration_level + 1.5 * (b_vibration_level - a_vibration_level) THEN b_vibration_level + 1.5 * (b_vibration_level - a_vibration_level) ELSE vibration_level END AS vibration_level, CASE WHEN oil_pressure < a_oil_pressure - 1.5 * (b_oil_pressure - a_oil_pressure) THEN a_oil_pressure - 1.5 * (b_oil_pressure - a_oil_pressure) WHEN oil_pressure > b_oil_pressure + 1.5 * (b_oil_pressure - a_oil_pressure) THEN b_oil_pressure + 1.5 * (b_oil_pressure - a_oil_pressure) ELSE oil_pressure END AS oil_pressure, CASE WHEN mileage < a_mileage - 1.5 * (b_mileage - a_mileage) THEN a_mileage - 1.5 * (b_mileage - a_mileage) WHEN mileage > b_mileage + 1.5 * (b_mileage - a_mileage) THEN b_mileage + 1.5 * (b_mileage - a_mileage) ELSE mileage END AS mileage, CASE WHEN battery_voltage < a_battery_voltage - 1.5 * (b_battery_voltage - a_battery_voltage) THEN a_battery_voltage - 1.5 * (b_battery_voltage - a_battery_voltage) WHEN battery_voltage > b_battery_voltage + 1.5 * (b_battery_voltage - a_battery_voltage) THEN b_battery_voltage + 1.5 * (b_battery_voltage - a_battery_voltage) ELSE battery_voltage END AS battery_voltage, CASE WHEN brake_wear < a_brake_wear - 1.5 * (b_brake_wear - a_brake_wear) THEN a_brake_wear - 1.5 * (b_brake_wear - a_brake_wear) WHEN brake_wear > b_brake_wear + 1.5 * (b_brake_wear - a_brake_wear) THEN b_brake_wear + 1.5 * (b_brake_wear - a_brake_wear) ELSE brake_wear END AS brake_wear, CASE WHEN ambient_temp < a_ambient_temp - 1.5 * (b_ambient_temp - a_ambient_temp) THEN a_ambient_temp - 1.5 * (b_ambient_temp - a_ambient_temp) WHEN ambient_temp > b_ambient_temp + 1.5 * (b_ambient_temp - a_ambient_temp) THEN b_ambient_temp + 1.5 * (b_ambient_temp - a_ambient_temp) ELSE ambient_temp END AS ambient_temp, CASE WHEN load_weight < a_load_weight - 1.5 * (b_load_weight - a_load_weight) THEN a_load_weight - 1.5 * (b_load_weight - a_load_weight) WHEN load_weight > b_load_weight + 1.5 * (b_load_weight - a_load_weight) THEN b_load_weight + 1.5 * (b_load_weight - a_load_weight) ELSE load_weight END AS load_weight FROM r, q
