WITH k0 AS (SELECT *, CAST(CASE WHEN lower(CAST(engine_temp AS VARCHAR)) LIKE '%nan' THEN NULL ELSE engine_temp END AS DOUBLE) AS z_engine_temp, CAST(CASE WHEN lower(CAST(vibration_level AS VARCHAR)) LIKE '%nan' THEN NULL ELSE vibration_level END AS DOUBLE) AS z_vibration_level, CAST(CASE WHEN lower(CAST(oil_pressure AS VARCHAR)) LIKE '%nan' THEN NULL ELSE oil_pressure END AS DOUBLE) AS z_oil_pressure, CAST(CASE WHEN lower(CAST(rpm AS VARCHAR)) LIKE '%nan' THEN NULL ELSE rpm END AS DOUBLE) AS z_rpm, CAST(CASE WHEN lower(CAST(mileage AS VARCHAR)) LIKE '%nan' THEN NULL ELSE mileage END AS DOUBLE) AS z_mileage, CAST(CASE WHEN lower(CAST(battery_voltage AS VARCHAR)) LIKE '%nan' THEN NULL ELSE battery_voltage END AS DOUBLE) AS z_battery_voltage, CAST(CASE WHEN lower(CAST(brake_wear AS VARCHAR)) LIKE '%nan' THEN NULL ELSE brake_wear END AS DOUBLE) AS z_brake_wear, CAST(CASE WHEN lower(CAST(ambient_temp AS VARCHAR)) LIKE '%nan' THEN NULL ELSE ambient_temp END AS DOUBLE) AS z_ambient_temp, CAST(CASE WHEN lower(CAST(load_weight AS VARCHAR)) LIKE '%nan' THEN NULL ELSE load_weight END AS DOUBLE) AS z_load_weight FROM sensor_readings),
s0 AS (SELECT avg(z_engine_temp) AS m, stddev_pop(z_engine_temp) AS s FROM k0),
k1 AS (SELECT k0.* FROM k0, s0 WHERE s0.s IS NULL OR s0.s = 0 OR z_engine_temp IS NULL OR abs(z_engine_temp - s0.m) / s0.s < 1.5),
s1 AS (SELECT avg(z_vibration_level) AS m, stddev_pop(z_vibration_level) AS s FROM k1),
k2 AS (SELECT k1.* FROM k1, s1 WHERE s1.s IS NULL OR s1.s = 0 OR z_vibration_level IS NULL OR abs(z_vibration_level - s1.m) / s1.s < 1.5),
s2 AS (SELECT avg(z_oil_pressure) AS m, stddev_pop(z_oil_pressure) AS s FROM k2),
k3 AS (SELECT k2.* FROM k2, s2 WHERE s2.s IS NULL OR s2.s = 0 OR z_oil_pressure IS NULL OR abs(z_oil_pressure - s2.m) / s2.s < 1.5),
s3 AS (SELECT avg(z_rpm) AS m, stddev_pop(z_rpm) AS s FROM k3),
k4 AS (SELECT k3.* FROM k3, s3 WHERE s3.s IS NULL OR s3.s = 0 OR z_rpm IS NULL OR abs(z_rpm - s3.m) / s3.s < 1.5),
s4 AS (SELECT avg(z_mileage) AS m, stddev_pop(z_mileage) AS s FROM k4),
k5 AS (SELECT k4.* FROM k4, s4 WHERE s4.s IS NULL OR s4.s = 0 OR z_mileage IS NULL OR abs(z_mileage - s4.m) / s4.s < 1.5),
s5 AS (SELECT avg(z_battery_voltage) AS m, stddev_pop(z_battery_voltage) AS s FROM k5),
k6 AS (SELECT k5.* FROM k5, s5 WHERE s5.s IS NULL OR s5.s = 0 OR z_battery_voltage IS NULL OR abs(z_battery_voltage - s5.m) / s5.s < 1.5),
s6 AS (SELECT avg(z_brake_wear) AS m, stddev_pop(z_brake_wear) AS s FROM k6),
k7 AS (SELECT k6.* FROM k6, s6 WHERE s6.s IS NULL OR s6.s = 0 OR z_brake_wear IS NULL OR abs(z_brake_wear - s6.m) / s6.s < 1.5),
s7 AS (SELECT avg(z_ambient_temp) AS m, stddev_pop(z_ambient_temp) AS s FROM k7),
k8 AS (SELECT k7.* FROM k7, s7 WHERE s7.s IS NULL OR s7.s = 0 OR z_ambient_temp IS NULL OR abs(z_ambient_temp - s7.m) / s7.s < 1.5),
s8 AS (SELECT avg(z_load_weight) AS m, stddev_pop(z_load_weight) AS s FROM k8),
k9 AS (SELECT k8.* FROM k8, s8 WHERE s8.s IS NULL OR s8.s = 0 OR z_load_weight IS NULL OR abs(z_load_weight - s8.m) / s8.s < 1.5)
SELECT ingest_seq, vehicle_id, timestamp, engine_temp, vibration_level, oil_pressure, rpm, mileage, battery_voltage, brake_wear,
       tire_pressure, ambient_temp, load_weight FROM k9
