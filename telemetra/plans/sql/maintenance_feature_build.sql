WITH raw AS (
  SELECT DISTINCT * FROM maintenance_records
  WHERE vehicle_id IS NOT NULL AND trim(vehicle_id) <> '' AND date IS NOT NULL),
history AS (
  SELECT record_id, vehicle_id, date, maintenance_type,
    CASE WHEN failure_type IS NULL OR failure_type = '' THEN 'unknown' ELSE failure_type END AS failure_type,
    coalesce(severity, 'low') AS severity,
    CASE WHEN parts_replaced IS NULL OR trim(parts_replaced) = '' THEN CAST([] AS VARCHAR[])
         WHEN starts_with(trim(parts_replaced), '[') AND json_valid(trim(parts_replaced))
           THEN from_json(trim(parts_replaced), '["VARCHAR"]')
         WHEN starts_with(trim(parts_replaced), '[') AND json_valid(replace(trim(parts_replaced), '''', '"'))
           THEN from_json(replace(trim(parts_replaced), '''', '"'), '["VARCHAR"]')
         ELSE list_filter(list_transform(string_split(trim(parts_replaced), ','), lambda x: trim(x)), lambda x: x <> '') END
      AS parts_replaced,
    coalesce(repair_cost, 0.0) AS repair_cost, coalesce(downtime_hours, 0.0) AS downtime_hours,
    technician_id, workshop_id, root_cause, action_taken, notes, next_maintenance_date
  FROM raw),
g AS (SELECT *, coalesce(CAST(floor((epoch_us(date) - epoch_us(lag(date) OVER w)) / 86400000000.0) AS BIGINT), 0) AS days_since_last_maintenance, lag(repair_cost) OVER w AS prev_cost
      FROM history WINDOW w AS (PARTITION BY vehicle_id ORDER BY date, record_id))
SELECT record_id, vehicle_id, date, maintenance_type, failure_type, severity, parts_replaced, repair_cost, downtime_hours, technician_id,
  workshop_id, root_cause, action_taken, notes, next_maintenance_date, days_since_last_maintenance,
  CAST(row_number() OVER w AS INTEGER) AS maintenance_count, avg(days_since_last_maintenance) OVER r AS avg_days_between_maintenance,
  sum(repair_cost) OVER r AS cumulative_repair_cost, avg(repair_cost) OVER r AS avg_repair_cost,
  CASE WHEN prev_cost IS NULL THEN 0.0 WHEN prev_cost = 0 AND repair_cost = 0 THEN 0.0 WHEN prev_cost = 0 THEN NULL ELSE repair_cost / prev_cost - 1 END AS cost_trend,
  count(*) FILTER (WHERE failure_type = 'engine') OVER r AS failure_engine_count, count(*) FILTER (WHERE failure_type = 'brake') OVER r AS failure_brake_count,
  count(*) FILTER (WHERE failure_type = 'electrical') OVER r AS failure_electrical_count,
  count(*) FILTER (WHERE failure_type = 'transmission') OVER r AS failure_transmission_count,
  count(*) FILTER (WHERE failure_type = 'tire') OVER r AS failure_tire_count, count(*) FILTER (WHERE failure_type = 'battery') OVER r AS failure_battery_count,
  CAST(max(CASE WHEN severity = 'critical' THEN 1 ELSE 0 END) OVER (PARTITION BY vehicle_id) AS INTEGER) AS had_critical_failure
FROM g WINDOW w AS (PARTITION BY vehicle_id ORDER BY date, record_id),
  r AS (PARTITION BY vehicle_id ORDER BY date, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
