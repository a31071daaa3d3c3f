WITH resets AS (
  SELECT * FROM asset_registry_changes WHERE action IN ('register', 'delete')
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY change_id DESC) = 1),
live AS (SELECT * FROM resets WHERE action = 'register'),
upd AS (SELECT c.* FROM asset_registry_changes c JOIN live l ON c.vehicle_id = l.vehicle_id
        WHERE c.action = 'update' AND c.change_id > l.change_id),
last_upd AS (SELECT vehicle_id, max(changed_at) AS upd_at,
    arg_max(asset_type, change_id) FILTER (WHERE asset_type IS NOT NULL) AS asset_type,
    arg_max(make, change_id) FILTER (WHERE make IS NOT NULL) AS make,
    arg_max(model, change_id) FILTER (WHERE model IS NOT NULL) AS model,
    arg_max(model_year, change_id) FILTER (WHERE model_year IS NOT NULL) AS model_year,
    arg_max(depot, change_id) FILTER (WHERE depot IS NOT NULL) AS depot
  FROM upd GROUP BY vehicle_id)
SELECT l.vehicle_id, coalesce(u.asset_type, l.asset_type) AS asset_type, coalesce(u.make, l.make) AS make,
       coalesce(u.model, l.model) AS model, coalesce(u.model_year, l.model_year) AS model_year,
       coalesce(u.depot, l.depot) AS depot, l.changed_at AS registered_at, coalesce(u.upd_at, l.changed_at) AS updated_at
FROM live l LEFT JOIN last_upd u ON l.vehicle_id = u.vehicle_id
