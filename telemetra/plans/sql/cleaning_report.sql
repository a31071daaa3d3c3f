WITH c AS (SELECT DISTINCT vehicle_id, timestamp, CAST(CASE WHEN lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan' THEN NULL ELSE engine_temp END AS DOUBLE) AS engine_temp, CAST(CASE WHEN lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan' THEN NULL ELSE vibration_level END AS DOUBLE) AS vibration_level, CAST(CASE WHEN lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan' THEN NULL ELSE oil_pressure END AS DOUBLE) AS oil_pressure, rpm, CAST(CASE WHEN lower(CAST(mileage AS VARCHAR)) LIKE '%nan' THEN NULL ELSE mileage END AS DOUBLE) AS mileage, CAST(CASE WHEN lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan' THEN NULL ELSE battery_voltage END AS DOUBLE) AS battery_voltage, CAST(CASE WHEN lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan' THEN NULL ELSE brake_wear END AS DOUBLE) AS brake_wear, coalesce(tire_pressure, [32.0, 32.0, 32.0, 32.0]) AS tire_pressure, CAST(CASE WHEN lower(CAST(ambient_temp AS VARCHAR)) LIKE '%nan' THEN NULL ELSE ambient_temp END AS DOUBLE) AS ambient_temp, CAST(CASE WHEN lower(CAST(load_weight AS VARCHAR)) LIKE '%nan' THEN NULL ELSE load_weight END AS DOUBLE) AS load_weight FROM sensor_readings),
m AS (SELECT median(engine_temp) AS m_engine_temp, median(vibration_level) AS m_vibration_level, median(oil_pressure) AS m_oil_pressure, median(rpm) AS m_rpm, median(mileage) AS m_mileage, median(battery_voltage) AS m_battery_voltage, median(brake_wear) AS m_brake_wear, median(ambient_temp) AS m_ambient_temp, median(load_weight) AS m_load_weight FROM c),
i AS (SELECT vehicle_id, timestamp, tire_pressure, coalesce(engine_temp, m_engine_temp) AS engine_temp, coalesce(vibration_level, m_vibration_level) AS vibration_level, coalesce(oil_pressure, m_oil_pressure) AS oil_pressure, coalesce(rpm, CAST(trunc(m_rpm) AS INTEGER)) AS rpm, coalesce(mileage, m_mileage) AS mileage, coalesce(battery_voltage, m_battery_voltage) AS battery_voltage, coalesce(brake_wear, m_brake_wear) AS brake_wear, coalesce(ambient_temp, m_ambient_temp) AS ambient_temp, coalesce(load_weight, m_load_weight) AS load_weight FROM c, m),
q AS (SELECT quantile_cont(engine_temp, 0.25) AS a_engine_temp, quantile_cont(engine_temp, 0.75) AS b_engine_temp, quantile_cont(vibration_level, 0.25) AS a_vibration_level, quantile_cont(vibration_level, 0.75) AS b_vibration_level, quantile_cont(oil_pressure, 0.25) AS a_oil_pressure, quantile_cont(oil_pressure, 0.75) AS b_oil_pressure, quantile_cont(mileage, 0.25) AS a_mileage, quantile_cont(mileage, 0.75) AS b_mileage, quantile_cont(battery_voltage, 0.25) AS a_battery_voltage, quantile_cont(battery_voltage, 0.75) AS b_battery_voltage, quantile_cont(brake_wear, 0.25) AS a_brake_wear, quantile_cont(brake_wear, 0.75) AS b_brake_wear, quantile_cont(ambient_temp, 0.25) AS a_ambient_temp, quantile_cont(ambient_temp, 0.75) AS b_ambient_temp, quantile_cont(load_weight, 0.25) AS a_load_weight, quantile_cont(load_weight, 0.75) AS b_load_weight FROM i),
k AS (SELECT vehicle_id, timestamp, rpm, tire_pressure, CASE WHEN engine_temp < a_engine_temp - 1.5 * (b_engine_temp - a_engine_temp) THEN a_engine_temp - 1.5 * (b_engine_temp - a_engine_temp) WHEN engine_temp > b_engine_temp + 1.5 * (b_engine_temp - a_engine_temp) THEN b_engine_temp + 1.5 * (b_engine_temp - a_engine_temp) ELSE engine_temp END AS engine_temp, CASE WHEN vibration_level < a_vibration_level - 1.5 * (b_vibration_level - a_vibration_level) THEN a_vibration_level - 1.5 * (b_vibration_level - a_vibration_level) WHEN vibration_level > b_vibration_level + 1.5 * (b_vibration_level - a_vibration_level) THEN b_vibration_level + 1.5 * (b_vibration_level - a_vibration_level) ELSE vibration_level END AS vibration_level, CASE WHEN oil_pressure < a_oil_pressure - 1.5 * (b_oil_pressure - a_oil_pressure) THEN a_oil_pressure - 1.5 * (b_oil_pressure - a_oil_pressure) WHEN oil_pressure > b_oil_pressure + 1.5 * (b_oil_pressure - a_oil_pressure) THEN b_oil_pressure + 1.5 * (b_oil_pressure - a_oil_pressure) ELSE oil_pressure END AS oil_pressure, CASE WHEN mileage < a_mileage - 1.5 * (b_mileage - a_mileage) THEN a_mileage - 1.5 * (b_mileage - a_mileage) WHEN mileage > b_mileage + 1.5 * (b_mileage - a_mileage) THEN b_mileage + 1.5 * (b_mileage - a_mileage) ELSE mileage END AS mileage, CASE WHEN battery_voltage < a_battery_voltage - 1.5 * (b_battery_voltage - a_battery_voltage) THEN a_battery_voltage - 1.5 * (b_battery_voltage - a_battery_voltage) WHEN battery_voltage > b_battery_voltage + 1.5 * (b_battery_voltage - a_battery_voltage) THEN b_battery_voltage + 1.5 * (b_battery_voltage - a_battery_voltage) ELSE battery_voltage END AS battery_voltage, CASE WHEN brake_wear < a_brake_wear - 1.5 * (b_brake_wear - a_brake_wear) THEN a_brake_wear - 1.5 * (b_brake_wear - a_brake_wear) WHEN brake_wear > b_brake_wear + 1.5 * (b_brake_wear - a_brake_wear) THEN b_brake_wear + 1.5 * (b_brake_wear - a_brake_wear) ELSE brake_wear END AS brake_wear, CASE WHEN ambient_temp < a_ambient_temp - 1.5 * (b_ambient_temp - a_ambient_temp) THEN a_ambient_temp - 1.5 * (b_ambient_temp - a_ambient_temp) WHEN ambient_temp > b_ambient_temp + 1.5 * (b_ambient_temp - a_ambient_temp) THEN b_ambient_temp + 1.5 * (b_ambient_temp - a_ambient_temp) ELSE ambient_temp END AS ambient_temp, CASE WHEN load_weight < a_load_weight - 1.5 * (b_load_weight - a_load_weight) THEN a_load_weight - 1.5 * (b_load_weight - a_load_weight) WHEN load_weight > b_load_weight + 1.5 * (b_load_weight - a_load_weight) THEN b_load_weight + 1.5 * (b_load_weight - a_load_weight) ELSE load_weight END AS load_weight FROM i, q),
kept AS (SELECT * FROM k WHERE engine_temp BETWEEN 0 AND 200 AND vibration_level BETWEEN 0 AND 50 AND oil_pressure BETWEEN 0 AND 100 AND rpm BETWEEN 0 AND 10000
  AND battery_voltage BETWEEN 0 AND 20 AND brake_wear BETWEEN 0 AND 100 AND load_weight BETWEEN 0 AND 10000)
SELECT 'rows_before' AS step, (SELECT count(*) FROM sensor_readings) AS rows
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM c)
UNION ALL SELECT 'out_of_range_removed', (SELECT count(*) FROM c) - (SELECT count(*) FROM kept)
UNION ALL SELECT 'rows_after', (SELECT count(*) FROM kept)
UNION ALL SELECT 'imputed_engine_temp', (SELECT count(*) FROM c WHERE engine_temp IS NULL)
UNION ALL SELECT 'imputed_vibration_level', (SELECT count(*) FROM c WHERE vibration_level IS NULL)
UNION ALL SELECT 'imputed_oil_pressure', (SELECT count(*) FROM c WHERE oil_pressure IS NULL)
UNION ALL SELECT 'imputed_rpm', (SELECT count(*) FROM c WHERE rpm IS NULL)
UNION ALL SELECT 'imputed_mileage', (SELECT count(*) FROM c WHERE mileage IS NULL)
UNION ALL SELECT 'imputed_battery_voltage', (SELECT count(*) FROM c WHERE battery_voltage IS NULL)
UNION ALL SELECT 'imputed_brake_wear', (SELECT count(*) FROM c WHERE brake_wear IS NULL)
UNION ALL SELECT 'imputed_ambient_temp', (SELECT count(*) FROM c WHERE ambient_temp IS NULL)
UNION ALL SELECT 'imputed_load_weight', (SELECT count(*) FROM c WHERE load_weight IS NULL)
