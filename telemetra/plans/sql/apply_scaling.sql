WITH s AS (SELECT avg(op_setting_1) AS m_op_setting_1, CASE WHEN coalesce(stddev_pop(op_setting_1), 0) = 0 THEN 1.0 ELSE stddev_pop(op_setting_1) END AS s_op_setting_1, avg(op_setting_2) AS m_op_setting_2, CASE WHEN coalesce(stddev_pop(op_setting_2), 0) = 0 THEN 1.0 ELSE stddev_pop(op_setting_2) END AS s_op_setting_2, avg(op_setting_3) AS m_op_setting_3, CASE WHEN coalesce(stddev_pop(op_setting_3), 0) = 0 THEN 1.0 ELSE stddev_pop(op_setting_3) END AS s_op_setting_3, avg(sensor_1) AS m_sensor_1, CASE WHEN coalesce(stddev_pop(sensor_1), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_1) END AS s_sensor_1, avg(sensor_2) AS m_sensor_2, CASE WHEN coalesce(stddev_pop(sensor_2), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_2) END AS s_sensor_2, avg(sensor_3) AS m_sensor_3, CASE WHEN coalesce(stddev_pop(sensor_3), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_3) END AS s_sensor_3, avg(sensor_4) AS m_sensor_4, CASE WHEN coalesce(stddev_pop(sensor_4), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_4) END AS s_sensor_4, avg(sensor_5) AS m_sensor_5, CASE WHEN coalesce(stddev_pop(sensor_5), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_5) END AS s_sensor_5, avg(sensor_6) AS m_sensor_6, CASE WHEN coalesce(stddev_pop(sensor_6), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_6) END AS s_sensor_6, avg(sensor_7) AS m_sensor_7, CASE WHEN coalesce(stddev_pop(sensor_7), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_7) END AS s_sensor_7, avg(sensor_8) AS m_sensor_8, CASE WHEN coalesce(stddev_pop(sensor_8), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_8) END AS s_sensor_8, avg(sensor_9) AS m_sensor_9, CASE WHEN coalesce(stddev_pop(sensor_9), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_9) END AS s_sensor_9, avg(sensor_10) AS m_sensor_10, CASE WHEN coalesce(stddev_pop(sensor_10), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_10) END AS s_sensor_10, avg(sensor_11) AS m_sensor_11, CASE WHEN coalesce(stddev_pop(sensor_11), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_11) END AS s_sensor_11, avg(sensor_12) AS m_sensor_12, CASE WHEN coalesce(stddev_pop(sensor_12), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_12) END AS s_sensor_12, avg(sensor_13) AS m_sensor_13, CASE WHEN coalesce(stddev_pop(sensor_13), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_13) END AS s_sensor_13, avg(sensor_14) AS m_sensor_14, CASE WHEN coalesce(stddev_pop(sensor_14), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_14) END AS s_sensor_14, avg(sensor_15) AS m_sensor_15, CASE WHEN coalesce(stddev_pop(sensor_15), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_15) END AS s_sensor_15, avg(sensor_16) AS m_sensor_16, CASE WHEN coalesce(stddev_pop(sensor_16), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_16) END AS s_sensor_16, avg(sensor_17) AS m_sensor_17, CASE WHEN coalesce(stddev_pop(sensor_17), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_17) END AS s_sensor_17, avg(sensor_18) AS m_sensor_18, CASE WHEN coalesce(stddev_pop(sensor_18), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_18) END AS s_sensor_18, avg(sensor_19) AS m_sensor_19, CASE WHEN coalesce(stddev_pop(sensor_19), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_19) END AS s_sensor_19, avg(sensor_20) AS m_sensor_20, CASE WHEN coalesce(stddev_pop(sensor_20), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_20) END AS s_sensor_20, avg(sensor_21) AS m_sensor_21, CASE WHEN coalesce(stddev_pop(sensor_21), 0) = 0 THEN 1.0 ELSE stddev_pop(sensor_21) END AS s_sensor_21 FROM engine_cycles WHERE subset = 'train')
SELECT subset, unit_number, time_in_cycles, (op_setting_1 - m_op_setting_1) / s_op_setting_1 AS op_setting_1, (op_setting_2 - m_op_setting_2) / s_op_setting_2 AS op_setting_2, (op_setting_3 - m_op_setting_3) / s_op_setting_3 AS op_setting_3, (sensor_1 - m_sensor_1) / s_sensor_1 AS sensor_1, (sensor_2 - m_sensor_2) / s_sensor_2 AS sensor_2, (sensor_3 - m_sensor_3) / s_sensor_3 AS sensor_3, (sensor_4 - m_sensor_4) / s_sensor_4 AS sensor_4, (sensor_5 - m_sensor_5) / s_sensor_5 AS sensor_5, (sensor_6 - m_sensor_6) / s_sensor_6 AS sensor_6, (sensor_7 - m_sensor_7) / s_sensor_7 AS sensor_7, (sensor_8 - m_sensor_8) / s_sensor_8 AS sensor_8, (sensor_9 - m_sensor_9) / s_sensor_9 AS sensor_9, (sensor_10 - m_sensor_10) / s_sensor_10 AS sensor_10, (sensor_11 - m_sensor_11) / s_sensor_11 AS sensor_11, (sensor_12 - m_sensor_12) / s_sensor_12 AS sensor_12, (sensor_13 - m_sensor_13) / s_sensor_13 AS sensor_13, (sensor_14 - m_sensor_14) / s_sensor_14 AS sensor_14, (sensor_15 - m_sensor_15) / s_sensor_15 AS sensor_15, (sensor_16 - m_sensor_16) / s_sensor_16 AS sensor_16, (sensor_17 - m_sensor_17) / s_sensor_17 AS sensor_17, (sensor_18 - m_sensor_18) / s_sensor_18 AS sensor_18, (sensor_19 - m_sensor_19) / s_sensor_19 AS sensor_19, (sensor_20 - m_sensor_20) / s_sensor_20 AS sensor_20, (sensor_21 - m_sensor_21) / s_sensor_21 AS sensor_21 FROM engine_cycles, s WHERE subset = 'test'
