"""DuckDB reference SQL for the model registry jobs."""

BEST_RUNS = """
WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n_scored
    FROM model_runs WHERE experiment_id = '0' AND NOT isnan(rmse)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY rmse, started_at DESC, run_id) = 1
)
SELECT symbol, n_runs, coalesce(n_scored, 0) AS n_scored,
       coalesce(run_id, 'default') AS best_run_id, rmse AS best_rmse, fine_tune_month
FROM (SELECT symbol, count(*) FILTER (experiment_id = '0') AS n_runs FROM model_runs GROUP BY 1)
LEFT JOIN best USING (symbol)
"""

RUN_ENTRIES = """
WITH metrics AS (
    SELECT run_id, name, generate_subscripts(history, 1) - 1 AS step, unnest(history) AS v
    FROM (SELECT run_id, [rmse] AS rmse, [accuracy] AS accuracy, train_loss, val_loss
          FROM model_runs)
    UNPIVOT (history FOR name IN (rmse, accuracy, train_loss, val_loss))
)
SELECT run_id, name, 0 AS step, 'param' AS kind, text_value, NULL::DOUBLE AS number_value
FROM model_runs UNPIVOT (text_value FOR name IN (window_size, target_shift, fine_tune_month))
UNION ALL
SELECT run_id, name, step::INT, 'metric', NULL, if(isnan(v), NULL, v) FROM metrics
WHERE v IS NOT NULL
"""
