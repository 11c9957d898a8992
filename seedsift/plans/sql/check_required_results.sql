WITH required AS (
    SELECT
        run_id,
        unnest(range(5)) AS place,
        unnest([
            'data_profile.json', 'model_comparison.csv', 'robustness.csv', 'feature_ablation.csv',
            'loss_history.csv'
        ]) AS file_name
    FROM experiment_runs
)
SELECT
    run_id,
    count(found)::INT AS present_count,
    coalesce(list(file_name ORDER BY place) FILTER (found IS NULL), []) AS missing_files,
    present_count = 5 AS ready
FROM required
LEFT JOIN (SELECT DISTINCT run_id, file_name, true AS found FROM result_files)
    USING (run_id, file_name)
GROUP BY run_id
