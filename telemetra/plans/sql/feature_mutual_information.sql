WITH lab AS (SELECT *, least(max(time_in_cycles) OVER (PARTITION BY unit_number) - time_in_cycles, 125) AS rul FROM engine_cycles WHERE subset = 'train')
SELECT 'op_setting_1' AS feature, CASE WHEN (SELECT max(op_setting_1) = min(op_setting_1) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.op_setting_1 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(op_setting_1) AS xl, max(op_setting_1) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'op_setting_2' AS feature, CASE WHEN (SELECT max(op_setting_2) = min(op_setting_2) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.op_setting_2 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(op_setting_2) AS xl, max(op_setting_2) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'op_setting_3' AS feature, CASE WHEN (SELECT max(op_setting_3) = min(op_setting_3) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.op_setting_3 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(op_setting_3) AS xl, max(op_setting_3) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_1' AS feature, CASE WHEN (SELECT max(sensor_1) = min(sensor_1) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_1 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_1) AS xl, max(sensor_1) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_2' AS feature, CASE WHEN (SELECT max(sensor_2) = min(sensor_2) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_2 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_2) AS xl, max(sensor_2) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_3' AS feature, CASE WHEN (SELECT max(sensor_3) = min(sensor_3) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_3 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_3) AS xl, max(sensor_3) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_4' AS feature, CASE WHEN (SELECT max(sensor_4) = min(sensor_4) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_4 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_4) AS xl, max(sensor_4) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_5' AS feature, CASE WHEN (SELECT max(sensor_5) = min(sensor_5) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_5 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_5) AS xl, max(sensor_5) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_6' AS feature, CASE WHEN (SELECT max(sensor_6) = min(sensor_6) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_6 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_6) AS xl, max(sensor_6) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_7' AS feature, CASE WHEN (SELECT max(sensor_7) = min(sensor_7) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_7 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_7) AS xl, max(sensor_7) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_8' AS feature, CASE WHEN (SELECT max(sensor_8) = min(sensor_8) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_8 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_8) AS xl, max(sensor_8) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_9' AS feature, CASE WHEN (SELECT max(sensor_9) = min(sensor_9) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_9 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_9) AS xl, max(sensor_9) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_10' AS feature, CASE WHEN (SELECT max(sensor_10) = min(sensor_10) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_10 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_10) AS xl, max(sensor_10) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_11' AS feature, CASE WHEN (SELECT max(sensor_11) = min(sensor_11) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_11 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_11) AS xl, max(sensor_11) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_12' AS feature, CASE WHEN (SELECT max(sensor_12) = min(sensor_12) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_12 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_12) AS xl, max(sensor_12) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_13' AS feature, CASE WHEN (SELECT max(sensor_13) = min(sensor_13) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_13 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_13) AS xl, max(sensor_13) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_14' AS feature, CASE WHEN (SELECT max(sensor_14) = min(sensor_14) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_14 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_14) AS xl, max(sensor_14) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_15' AS feature, CASE WHEN (SELECT max(sensor_15) = min(sensor_15) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_15 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_15) AS xl, max(sensor_15) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_16' AS feature, CASE WHEN (SELECT max(sensor_16) = min(sensor_16) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_16 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_16) AS xl, max(sensor_16) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_17' AS feature, CASE WHEN (SELECT max(sensor_17) = min(sensor_17) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_17 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_17) AS xl, max(sensor_17) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_18' AS feature, CASE WHEN (SELECT max(sensor_18) = min(sensor_18) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_18 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_18) AS xl, max(sensor_18) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_19' AS feature, CASE WHEN (SELECT max(sensor_19) = min(sensor_19) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_19 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_19) AS xl, max(sensor_19) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_20' AS feature, CASE WHEN (SELECT max(sensor_20) = min(sensor_20) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_20 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_20) AS xl, max(sensor_20) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
UNION ALL SELECT 'sensor_21' AS feature, CASE WHEN (SELECT max(sensor_21) = min(sensor_21) FROM lab) THEN 0.0 ELSE (
  SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
    SELECT nxy, sum(nxy) OVER () AS n, sum(nxy) OVER (PARTITION BY xb) AS nx, sum(nxy) OVER (PARTITION BY yb) AS ny FROM (
      SELECT xb, yb, count(*) AS nxy FROM (
        SELECT CASE WHEN b.xh = b.xl THEN 0 ELSE least(floor((l.sensor_21 - b.xl) / (b.xh - b.xl) * 10), 9) END AS xb,
               CASE WHEN b.yh = b.yl THEN 0 ELSE least(floor((l.rul - b.yl) / (b.yh - b.yl) * 10), 9) END AS yb
        FROM lab l, (SELECT min(sensor_21) AS xl, max(sensor_21) AS xh, min(rul) AS yl, max(rul) AS yh FROM lab) b) GROUP BY xb, yb))) END AS mutual_information
