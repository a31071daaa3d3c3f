WITH s AS (SELECT quantile_cont(op_setting_1, 0.5) AS m_op_setting_1, CASE WHEN quantile_cont(op_setting_1, 0.75) - quantile_cont(op_setting_1, 0.25) = 0 THEN 1.0 ELSE quantile_cont(op_setting_1, 0.75) - quantile_cont(op_setting_1, 0.25) END AS s_op_setting_1, quantile_cont(op_setting_2, 0.5) AS m_op_setting_2, CASE WHEN quantile_cont(op_setting_2, 0.75) - quantile_cont(op_setting_2, 0.25) = 0 THEN 1.0 ELSE quantile_cont(op_setting_2, 0.75) - quantile_cont(op_setting_2, 0.25) END AS s_op_setting_2, quantile_cont(op_setting_3, 0.5) AS m_op_setting_3, CASE WHEN quantile_cont(op_setting_3, 0.75) - quantile_cont(op_setting_3, 0.25) = 0 THEN 1.0 ELSE quantile_cont(op_setting_3, 0.75) - quantile_cont(op_setting_3, 0.25) END AS s_op_setting_3, quantile_cont(sensor_1, 0.5) AS m_sensor_1, CASE WHEN quantile_cont(sensor_1, 0.75) - quantile_cont(sensor_1, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_1, 0.75) - quantile_cont(sensor_1, 0.25) END AS s_sensor_1, quantile_cont(sensor_2, 0.5) AS m_sensor_2, CASE WHEN quantile_cont(sensor_2, 0.75) - quantile_cont(sensor_2, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_2, 0.75) - quantile_cont(sensor_2, 0.25) END AS s_sensor_2, quantile_cont(sensor_3, 0.5) AS m_sensor_3, CASE WHEN quantile_cont(sensor_3, 0.75) - quantile_cont(sensor_3, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_3, 0.75) - quantile_cont(sensor_3, 0.25) END AS s_sensor_3, quantile_cont(sensor_4, 0.5) AS m_sensor_4, CASE WHEN quantile_cont(sensor_4, 0.75) - quantile_cont(sensor_4, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_4, 0.75) - quantile_cont(sensor_4, 0.25) END AS s_sensor_4, quantile_cont(sensor_5, 0.5) AS m_sensor_5, CASE WHEN quantile_cont(sensor_5, 0.75) - quantile_cont(sensor_5, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_5, 0.75) - quantile_cont(sensor_5, 0.25) END AS s_sensor_5, quantile_cont(sensor_6, 0.5) AS m_sensor_6, CASE WHEN quantile_cont(sensor_6, 0.75) - quantile_cont(sensor_6, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_6, 0.75) - quantile_cont(sensor_6, 0.25) END AS s_sensor_6, quantile_cont(sensor_7, 0.5) AS m_sensor_7, CASE WHEN quantile_cont(sensor_7, 0.75) - quantile_cont(sensor_7, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_7, 0.75) - quantile_cont(sensor_7, 0.25) END AS s_sensor_7, quantile_cont(sensor_8, 0.5) AS m_sensor_8, CASE WHEN quantile_cont(sensor_8, 0.75) - quantile_cont(sensor_8, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_8, 0.75) - quantile_cont(sensor_8, 0.25) END AS s_sensor_8, quantile_cont(sensor_9, 0.5) AS m_sensor_9, CASE WHEN quantile_cont(sensor_9, 0.75) - quantile_cont(sensor_9, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_9, 0.75) - quantile_cont(sensor_9, 0.25) END AS s_sensor_9, quantile_cont(sensor_10, 0.5) AS m_sensor_10, CASE WHEN quantile_cont(sensor_10, 0.75) - quantile_cont(sensor_10, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_10, 0.75) - quantile_cont(sensor_10, 0.25) END AS s_sensor_10, quantile_cont(sensor_11, 0.5) AS m_sensor_11, CASE WHEN quantile_cont(sensor_11, 0.75) - quantile_cont(sensor_11, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_11, 0.75) - quantile_cont(sensor_11, 0.25) END AS s_sensor_11, quantile_cont(sensor_12, 0.5) AS m_sensor_12, CASE WHEN quantile_cont(sensor_12, 0.75) - quantile_cont(sensor_12, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_12, 0.75) - quantile_cont(sensor_12, 0.25) END AS s_sensor_12, quantile_cont(sensor_13, 0.5) AS m_sensor_13, CASE WHEN quantile_cont(sensor_13, 0.75) - quantile_cont(sensor_13, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_13, 0.75) - quantile_cont(sensor_13, 0.25) END AS s_sensor_13, quantile_cont(sensor_14, 0.5) AS m_sensor_14, CASE WHEN quantile_cont(sensor_14, 0.75) - quantile_cont(sensor_14, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_14, 0.75) - quantile_cont(sensor_14, 0.25) END AS s_sensor_14, quantile_cont(sensor_15, 0.5) AS m_sensor_15, CASE WHEN quantile_cont(sensor_15, 0.75) - quantile_cont(sensor_15, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_15, 0.75) - quantile_cont(sensor_15, 0.25) END AS s_sensor_15, quantile_cont(sensor_16, 0.5) AS m_sensor_16, CASE WHEN quantile_cont(sensor_16, 0.75) - quantile_cont(sensor_16, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_16, 0.75) - quantile_cont(sensor_16, 0.25) END AS s_sensor_16, quantile_cont(sensor_17, 0.5) AS m_sensor_17, CASE WHEN quantile_cont(sensor_17, 0.75) - quantile_cont(sensor_17, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_17, 0.75) - quantile_cont(sensor_17, 0.25) END AS s_sensor_17, quantile_cont(sensor_18, 0.5) AS m_sensor_18, CASE WHEN quantile_cont(sensor_18, 0.75) - quantile_cont(sensor_18, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_18, 0.75) - quantile_cont(sensor_18, 0.25) END AS s_sensor_18, quantile_cont(sensor_19, 0.5) AS m_sensor_19, CASE WHEN quantile_cont(sensor_19, 0.75) - quantile_cont(sensor_19, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_19, 0.75) - quantile_cont(sensor_19, 0.25) END AS s_sensor_19, quantile_cont(sensor_20, 0.5) AS m_sensor_20, CASE WHEN quantile_cont(sensor_20, 0.75) - quantile_cont(sensor_20, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_20, 0.75) - quantile_cont(sensor_20, 0.25) END AS s_sensor_20, quantile_cont(sensor_21, 0.5) AS m_sensor_21, CASE WHEN quantile_cont(sensor_21, 0.75) - quantile_cont(sensor_21, 0.25) = 0 THEN 1.0 ELSE quantile_cont(sensor_21, 0.75) - quantile_cont(sensor_21, 0.25) END AS s_sensor_21 FROM engine_cycles)
SELECT subset, unit_number, time_in_cycles, (op_setting_1 - m_op_setting_1) / s_op_setting_1 AS op_setting_1, (op_setting_2 - m_op_setting_2) / s_op_setting_2 AS op_setting_2, (op_setting_3 - m_op_setting_3) / s_op_setting_3 AS op_setting_3, (sensor_1 - m_sensor_1) / s_sensor_1 AS sensor_1, (sensor_2 - m_sensor_2) / s_sensor_2 AS sensor_2, (sensor_3 - m_sensor_3) / s_sensor_3 AS sensor_3, (sensor_4 - m_sensor_4) / s_sensor_4 AS sensor_4, (sensor_5 - m_sensor_5) / s_sensor_5 AS sensor_5, (sensor_6 - m_sensor_6) / s_sensor_6 AS sensor_6, (sensor_7 - m_sensor_7) / s_sensor_7 AS sensor_7, (sensor_8 - m_sensor_8) / s_sensor_8 AS sensor_8, (sensor_9 - m_sensor_9) / s_sensor_9 AS sensor_9, (sensor_10 - m_sensor_10) / s_sensor_10 AS sensor_10, (sensor_11 - m_sensor_11) / s_sensor_11 AS sensor_11, (sensor_12 - m_sensor_12) / s_sensor_12 AS sensor_12, (sensor_13 - m_sensor_13) / s_sensor_13 AS sensor_13, (sensor_14 - m_sensor_14) / s_sensor_14 AS sensor_14, (sensor_15 - m_sensor_15) / s_sensor_15 AS sensor_15, (sensor_16 - m_sensor_16) / s_sensor_16 AS sensor_16, (sensor_17 - m_sensor_17) / s_sensor_17 AS sensor_17, (sensor_18 - m_sensor_18) / s_sensor_18 AS sensor_18, (sensor_19 - m_sensor_19) / s_sensor_19 AS sensor_19, (sensor_20 - m_sensor_20) / s_sensor_20 AS sensor_20, (sensor_21 - m_sensor_21) / s_sensor_21 AS sensor_21 FROM engine_cycles, s
