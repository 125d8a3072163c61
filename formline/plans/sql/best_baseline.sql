-- The predictor with the lowest holdout MAE, earlier listed first on ties.
SELECT predictor, mae, rmse FROM ({evaluate_baselines})
ORDER BY mae, CASE predictor WHEN 'Baseline_Last_Game' THEN 1 WHEN 'Baseline_3G_Rolling' THEN 2 ELSE 3 END
LIMIT 1
