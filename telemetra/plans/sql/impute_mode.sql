WITH m AS (
  SELECT c, arg_min(v, (-n, v)) AS mode FROM (
    SELECT 'severity' AS c, severity AS v, count(*) AS n FROM maintenance_records WHERE severity IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'failure_type', failure_type, count(*) FROM maintenance_records WHERE failure_type IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'workshop_id', workshop_id, count(*) FROM maintenance_records WHERE workshop_id IS NOT NULL GROUP BY 2) GROUP BY c)
SELECT record_id,
  coalesce(severity, (SELECT mode FROM m WHERE c = 'severity'), 'Unknown') AS severity,
  coalesce(failure_type, (SELECT mode FROM m WHERE c = 'failure_type'), 'Unknown') AS failure_type,
  coalesce(workshop_id, (SELECT mode FROM m WHERE c = 'workshop_id'), 'Unknown') AS workshop_id
FROM maintenance_records
