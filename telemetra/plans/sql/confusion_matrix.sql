WITH f AS (SELECT model_name, actual_failure_type AS actual, failure_type_pred AS predicted FROM prediction_log
      WHERE task = 'failure' AND failure_type_pred IS NOT NULL AND actual_failure_type IS NOT NULL)
SELECT model_name, actual, predicted, count(*) AS count FROM f GROUP BY 1, 2, 3
