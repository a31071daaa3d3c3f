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
g AS (SELECT *, CAST(floor((epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY vehicle_id ORDER BY date, record_id))) / 86400000000.0) AS BIGINT) AS gap FROM history)
SELECT vehicle_id, count(*) AS record_count, sum(repair_cost) AS total_cost, sum(downtime_hours) AS total_downtime,
       max(date) AS last_date, coalesce(avg(gap), 0.0) AS avg_gap_days
FROM g GROUP BY vehicle_id
