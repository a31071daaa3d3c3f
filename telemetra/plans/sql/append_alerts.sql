WITH usable AS (
  SELECT * FROM prediction_log
  WHERE (task = 'rul' AND rul_days_pred IS NOT NULL)
     OR (task = 'anomaly' AND anomaly_score IS NOT NULL AND is_anomaly IS NOT NULL)
     OR (task = 'failure' AND failure_type_pred IS NOT NULL AND confidence IS NOT NULL)),
win AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY vehicle_id, task ORDER BY predicted_at DESC, prediction_id DESC) = 1),
comb AS (
  SELECT v.vehicle_id, r.rul_days_pred AS rul_days,
    CASE WHEN r.rul_days_pred IS NULL THEN NULL WHEN r.rul_days_pred <= 3 THEN 'critical' WHEN r.rul_days_pred <= 7 THEN 'urgent'
         WHEN r.rul_days_pred <= 14 THEN 'warning' WHEN r.rul_days_pred <= 30 THEN 'monitoring' ELSE 'healthy' END AS rul_urgency,
    a.anomaly_score, a.is_anomaly, f.failure_type_pred AS predicted_failure, f.confidence, f.confidence >= 0.5 AS is_confident
  FROM (SELECT DISTINCT vehicle_id FROM usable) v
  LEFT JOIN win r ON r.vehicle_id = v.vehicle_id AND r.task = 'rul'
  LEFT JOIN win a ON a.vehicle_id = v.vehicle_id AND a.task = 'anomaly'
  LEFT JOIN win f ON f.vehicle_id = v.vehicle_id AND f.task = 'failure'),
al AS (
  SELECT vehicle_id, 1 AS k, 'rul_warning' AS alert_type, rul_urgency AS severity,
         'Vehicle ' || vehicle_id || ' has ' || CAST(CAST(round(CAST(rul_days AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' days remaining useful life' AS message
  FROM comb WHERE rul_urgency IN ('critical', 'urgent')
  UNION ALL
  SELECT vehicle_id, 2, 'anomaly_detected', CASE WHEN anomaly_score > 0.8 THEN 'high' ELSE 'medium' END,
         'Anomaly detected for vehicle ' || vehicle_id || ' (score: ' || CAST(CAST(round(CAST(anomaly_score AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR) || ')'
  FROM comb WHERE is_anomaly
  UNION ALL
  SELECT vehicle_id, 3, 'failure_prediction', 'high', 'Potential ' || predicted_failure || ' failure predicted for vehicle ' || vehicle_id
  FROM comb WHERE is_confident AND confidence > 0.7)
SELECT alert_id, vehicle_id, alert_type, severity, message, details, acknowledged, created_at, acknowledged_at FROM fleet_alerts
UNION ALL
SELECT sha256(vehicle_id || '|' || alert_type || '|' || '2025-06-01 00:00:00'), vehicle_id, alert_type, coalesce(severity, 'medium'),
       message, '', false, TIMESTAMP '2025-06-01', CAST(NULL AS TIMESTAMP) FROM al
