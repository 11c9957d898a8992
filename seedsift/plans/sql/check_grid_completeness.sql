WITH fitted AS (
    SELECT DISTINCT run_id, model_key, engineered_features
    FROM model_results
    SEMI JOIN model_specs USING (model_key)
),
noisy AS (
    SELECT DISTINCT
        run_id,
        model_key,
        noise_type,
        strength,
        noise_type IN ('gaussian', 'missing', 'label') AND strength IN (0.05, 0.1, 0.2)
            OR noise_type = 'impulse' AND strength IN (0.01, 0.03, 0.05) AS on_grid,
        noise_type = 'clean' AND strength = 0 AS is_baseline
    FROM robustness_results
    SEMI JOIN model_specs USING (model_key)
),
gaps AS (
    SELECT
        run_id,
        models - (SELECT count(*) FROM fitted WHERE run_id = run.run_id AND engineered_features)
            AS missing_models,
        2 * models - (SELECT count(*) FROM fitted WHERE run_id = run.run_id)
            AS missing_ablation_cells,
        12 * models - (SELECT count(*) FROM noisy WHERE run_id = run.run_id AND on_grid)
            AS missing_noise_cells,
        models - (SELECT count(*) FROM noisy WHERE run_id = run.run_id AND is_baseline)
            AS missing_baselines
    FROM (SELECT run_id, (SELECT count(*) FROM model_specs) AS models FROM experiment_runs) AS run
)
SELECT
    *,
    missing_models + missing_ablation_cells + missing_noise_cells + missing_baselines = 0
        AS complete
FROM gaps
