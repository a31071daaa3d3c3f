WITH c AS (SELECT v, CAST(row_number() OVER (ORDER BY encode(v)) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT event_type AS v FROM operational_logs WHERE event_type IS NOT NULL))
SELECT vehicle_id, event_type, coalesce(code, 0) AS event_type_code FROM operational_logs LEFT JOIN c ON event_type = c.v
