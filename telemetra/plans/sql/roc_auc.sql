WITH a AS (SELECT model_name, anomaly_score AS s, actual_anomaly AS l FROM prediction_log
           WHERE task = 'anomaly' AND is_anomaly IS NOT NULL AND anomaly_score IS NOT NULL AND actual_anomaly IS NOT NULL),
pairs AS (SELECT p.model_name, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS u
          FROM a p JOIN a n ON p.model_name = n.model_name AND p.l AND NOT n.l GROUP BY p.model_name),
c AS (SELECT model_name, count(*) FILTER (WHERE l) AS positives, count(*) FILTER (WHERE NOT l) AS negatives FROM a GROUP BY 1)
SELECT c.model_name, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(u, 0) / (positives * negatives) ELSE 0.0 END AS auc
FROM c LEFT JOIN pairs USING (model_name)
