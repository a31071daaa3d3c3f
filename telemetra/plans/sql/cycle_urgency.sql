WITH c AS (SELECT line_no, CAST(least(greatest(rul, 0), 125) AS INTEGER) AS rul_clipped FROM engine_truth)
SELECT line_no, rul_clipped,
       CASE WHEN rul_clipped IS NULL THEN NULL WHEN rul_clipped <= 10 THEN 'critical' WHEN rul_clipped <= 20 THEN 'urgent'
            WHEN rul_clipped <= 40 THEN 'warning' WHEN rul_clipped <= 80 THEN 'monitoring' ELSE 'healthy' END AS urgency
FROM c
