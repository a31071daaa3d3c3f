SELECT subset, unit_number, time_in_cycles, coalesce(avg(op_setting_1) OVER w, 0.0) AS op_setting_1_roll_mean, coalesce(stddev_samp(op_setting_1) OVER w, 0.0) AS op_setting_1_roll_std, coalesce(avg(op_setting_2) OVER w, 0.0) AS op_setting_2_roll_mean, coalesce(stddev_samp(op_setting_2) OVER w, 0.0) AS op_setting_2_roll_std, coalesce(avg(op_setting_3) OVER w, 0.0) AS op_setting_3_roll_mean, coalesce(stddev_samp(op_setting_3) OVER w, 0.0) AS op_setting_3_roll_std, coalesce(avg(sensor_2) OVER w, 0.0) AS sensor_2_roll_mean, coalesce(stddev_samp(sensor_2) OVER w, 0.0) AS sensor_2_roll_std, coalesce(avg(sensor_3) OVER w, 0.0) AS sensor_3_roll_mean, coalesce(stddev_samp(sensor_3) OVER w, 0.0) AS sensor_3_roll_std, coalesce(avg(sensor_4) OVER w, 0.0) AS sensor_4_roll_mean, coalesce(stddev_samp(sensor_4) OVER w, 0.0) AS sensor_4_roll_std, coalesce(avg(sensor_7) OVER w, 0.0) AS sensor_7_roll_mean, coalesce(stddev_samp(sensor_7) OVER w, 0.0) AS sensor_7_roll_std, coalesce(avg(sensor_8) OVER w, 0.0) AS sensor_8_roll_mean, coalesce(stddev_samp(sensor_8) OVER w, 0.0) AS sensor_8_roll_std, coalesce(avg(sensor_9) OVER w, 0.0) AS sensor_9_roll_mean, coalesce(stddev_samp(sensor_9) OVER w, 0.0) AS sensor_9_roll_std, coalesce(avg(sensor_11) OVER w, 0.0) AS sensor_11_roll_mean, coalesce(stddev_samp(sensor_11) OVER w, 0.0) AS sensor_11_roll_std, coalesce(avg(sensor_12) OVER w, 0.0) AS sensor_12_roll_mean, coalesce(stddev_samp(sensor_12) OVER w, 0.0) AS sensor_12_roll_std, coalesce(avg(sensor_13) OVER w, 0.0) AS sensor_13_roll_mean, coalesce(stddev_samp(sensor_13) OVER w, 0.0) AS sensor_13_roll_std, coalesce(avg(sensor_14) OVER w, 0.0) AS sensor_14_roll_mean, coalesce(stddev_samp(sensor_14) OVER w, 0.0) AS sensor_14_roll_std, coalesce(avg(sensor_15) OVER w, 0.0) AS sensor_15_roll_mean, coalesce(stddev_samp(sensor_15) OVER w, 0.0) AS sensor_15_roll_std, coalesce(avg(sensor_17) OVER w, 0.0) AS sensor_17_roll_mean, coalesce(stddev_samp(sensor_17) OVER w, 0.0) AS sensor_17_roll_std, coalesce(avg(sensor_20) OVER w, 0.0) AS sensor_20_roll_mean, coalesce(stddev_samp(sensor_20) OVER w, 0.0) AS sensor_20_roll_std, coalesce(avg(sensor_21) OVER w, 0.0) AS sensor_21_roll_mean, coalesce(stddev_samp(sensor_21) OVER w, 0.0) AS sensor_21_roll_std FROM engine_cycles WINDOW w AS (PARTITION BY subset, unit_number ORDER BY time_in_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
