WITH r AS (SELECT subset, unit_number, time_in_cycles, op_setting_1, op_setting_2, op_setting_3, sensor_2, sensor_3, sensor_4, sensor_7, sensor_8, sensor_9, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_17, sensor_20, sensor_21, coalesce(avg(op_setting_1) OVER w, 0.0) AS op_setting_1_roll_mean, coalesce(stddev_samp(op_setting_1) OVER w, 0.0) AS op_setting_1_roll_std, coalesce(avg(op_setting_2) OVER w, 0.0) AS op_setting_2_roll_mean, coalesce(stddev_samp(op_setting_2) OVER w, 0.0) AS op_setting_2_roll_std, coalesce(avg(op_setting_3) OVER w, 0.0) AS op_setting_3_roll_mean, coalesce(stddev_samp(op_setting_3) OVER w, 0.0) AS op_setting_3_roll_std, coalesce(avg(sensor_2) OVER w, 0.0) AS sensor_2_roll_mean, coalesce(stddev_samp(sensor_2) OVER w, 0.0) AS sensor_2_roll_std, coalesce(avg(sensor_3) OVER w, 0.0) AS sensor_3_roll_mean, coalesce(stddev_samp(sensor_3) OVER w, 0.0) AS sensor_3_roll_std, coalesce(avg(sensor_4) OVER w, 0.0) AS sensor_4_roll_mean, coalesce(stddev_samp(sensor_4) OVER w, 0.0) AS sensor_4_roll_std, coalesce(avg(sensor_7) OVER w, 0.0) AS sensor_7_roll_mean, coalesce(stddev_samp(sensor_7) OVER w, 0.0) AS sensor_7_roll_std, coalesce(avg(sensor_8) OVER w, 0.0) AS sensor_8_roll_mean, coalesce(stddev_samp(sensor_8) OVER w, 0.0) AS sensor_8_roll_std, coalesce(avg(sensor_9) OVER w, 0.0) AS sensor_9_roll_mean, coalesce(stddev_samp(sensor_9) OVER w, 0.0) AS sensor_9_roll_std, coalesce(avg(sensor_11) OVER w, 0.0) AS sensor_11_roll_mean, coalesce(stddev_samp(sensor_11) OVER w, 0.0) AS sensor_11_roll_std, coalesce(avg(sensor_12) OVER w, 0.0) AS sensor_12_roll_mean, coalesce(stddev_samp(sensor_12) OVER w, 0.0) AS sensor_12_roll_std, coalesce(avg(sensor_13) OVER w, 0.0) AS sensor_13_roll_mean, coalesce(stddev_samp(sensor_13) OVER w, 0.0) AS sensor_13_roll_std, coalesce(avg(sensor_14) OVER w, 0.0) AS sensor_14_roll_mean, coalesce(stddev_samp(sensor_14) OVER w, 0.0) AS sensor_14_roll_std, coalesce(avg(sensor_15) OVER w, 0.0) AS sensor_15_roll_mean, coalesce(stddev_samp(sensor_15) OVER w, 0.0) AS sensor_15_roll_std, coalesce(avg(sensor_17) OVER w, 0.0) AS sensor_17_roll_mean, coalesce(stddev_samp(sensor_17) OVER w, 0.0) AS sensor_17_roll_std, coalesce(avg(sensor_20) OVER w, 0.0) AS sensor_20_roll_mean, coalesce(stddev_samp(sensor_20) OVER w, 0.0) AS sensor_20_roll_std, coalesce(avg(sensor_21) OVER w, 0.0) AS sensor_21_roll_mean, coalesce(stddev_samp(sensor_21) OVER w, 0.0) AS sensor_21_roll_std,
    max(time_in_cycles) OVER (PARTITION BY subset, unit_number) AS last_cycle FROM engine_cycles WINDOW w AS (PARTITION BY subset, unit_number ORDER BY time_in_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
u AS (SELECT DISTINCT unit_number FROM engine_cycles WHERE subset = 'train'),
sp AS (SELECT unit_number, CASE WHEN row_number() OVER (ORDER BY md5('42:' || CAST(unit_number AS VARCHAR)), unit_number)
          <= floor(0.2 * count(*) OVER ()) THEN 'validation' ELSE 'train' END AS split FROM u),
tu AS (SELECT unit_number, row_number() OVER (ORDER BY unit_number) AS k FROM (SELECT DISTINCT unit_number FROM engine_cycles WHERE subset = 'test')),
tt AS (SELECT rul, row_number() OVER (ORDER BY line_no) AS k FROM engine_truth)
SELECT r.subset, r.unit_number, r.time_in_cycles, sp.split, CAST(least(r.last_cycle - r.time_in_cycles, 125) AS INTEGER) AS rul,
       r.op_setting_1, r.op_setting_2, r.op_setting_3, r.sensor_2, r.sensor_3, r.sensor_4, r.sensor_7, r.sensor_8, r.sensor_9, r.sensor_11, r.sensor_12, r.sensor_13, r.sensor_14, r.sensor_15, r.sensor_17, r.sensor_20, r.sensor_21, r.op_setting_1_roll_mean, r.op_setting_1_roll_std, r.op_setting_2_roll_mean, r.op_setting_2_roll_std, r.op_setting_3_roll_mean, r.op_setting_3_roll_std, r.sensor_2_roll_mean, r.sensor_2_roll_std, r.sensor_3_roll_mean, r.sensor_3_roll_std, r.sensor_4_roll_mean, r.sensor_4_roll_std, r.sensor_7_roll_mean, r.sensor_7_roll_std, r.sensor_8_roll_mean, r.sensor_8_roll_std, r.sensor_9_roll_mean, r.sensor_9_roll_std, r.sensor_11_roll_mean, r.sensor_11_roll_std, r.sensor_12_roll_mean, r.sensor_12_roll_std, r.sensor_13_roll_mean, r.sensor_13_roll_std, r.sensor_14_roll_mean, r.sensor_14_roll_std, r.sensor_15_roll_mean, r.sensor_15_roll_std, r.sensor_17_roll_mean, r.sensor_17_roll_std, r.sensor_20_roll_mean, r.sensor_20_roll_std, r.sensor_21_roll_mean, r.sensor_21_roll_std
FROM r JOIN sp ON r.unit_number = sp.unit_number WHERE r.subset = 'train'
UNION ALL
SELECT r.subset, r.unit_number, r.time_in_cycles, 'test', CAST(tt.rul AS INTEGER),
       r.op_setting_1, r.op_setting_2, r.op_setting_3, r.sensor_2, r.sensor_3, r.sensor_4, r.sensor_7, r.sensor_8, r.sensor_9, r.sensor_11, r.sensor_12, r.sensor_13, r.sensor_14, r.sensor_15, r.sensor_17, r.sensor_20, r.sensor_21, r.op_setting_1_roll_mean, r.op_setting_1_roll_std, r.op_setting_2_roll_mean, r.op_setting_2_roll_std, r.op_setting_3_roll_mean, r.op_setting_3_roll_std, r.sensor_2_roll_mean, r.sensor_2_roll_std, r.sensor_3_roll_mean, r.sensor_3_roll_std, r.sensor_4_roll_mean, r.sensor_4_roll_std, r.sensor_7_roll_mean, r.sensor_7_roll_std, r.sensor_8_roll_mean, r.sensor_8_roll_std, r.sensor_9_roll_mean, r.sensor_9_roll_std, r.sensor_11_roll_mean, r.sensor_11_roll_std, r.sensor_12_roll_mean, r.sensor_12_roll_std, r.sensor_13_roll_mean, r.sensor_13_roll_std, r.sensor_14_roll_mean, r.sensor_14_roll_std, r.sensor_15_roll_mean, r.sensor_15_roll_std, r.sensor_17_roll_mean, r.sensor_17_roll_std, r.sensor_20_roll_mean, r.sensor_20_roll_std, r.sensor_21_roll_mean, r.sensor_21_roll_std
FROM r JOIN tu ON r.unit_number = tu.unit_number JOIN tt ON tu.k = tt.k
WHERE r.subset = 'test' AND r.time_in_cycles = r.last_cycle
