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
v AS (SELECT DISTINCT vehicle_id FROM history),
t AS (SELECT unnest(['engine', 'brake', 'electrical', 'transmission', 'tire', 'battery']) AS failure_type),
c AS (SELECT vehicle_id, count(*) FILTER (WHERE failure_type <> 'unknown') AS total FROM history GROUP BY 1),
n AS (SELECT vehicle_id, failure_type, count(*) AS k FROM history GROUP BY 1, 2)
SELECT v.vehicle_id, t.failure_type,
       CASE WHEN c.total > 0 THEN coalesce(n.k, 0) / c.total ELSE 0.0 END AS probability
FROM v CROSS JOIN t JOIN c ON c.vehicle_id = v.vehicle_id
LEFT JOIN n ON n.vehicle_id = v.vehicle_id AND n.failure_type = t.failure_type
