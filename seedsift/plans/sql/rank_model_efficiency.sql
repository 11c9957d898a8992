SELECT
    *,
    row_number() OVER (run ORDER BY train_seconds, model_key)::INT AS train_rank,
    row_number() OVER (run ORDER BY inference_ms_per_sample, model_key)::INT AS latency_rank,
    row_number() OVER (run ORDER BY model_size_mb, model_key)::INT AS size_rank
FROM (
    SELECT
        run_id,
        model_key,
        train_seconds,
        list_median([t FOR t IN inference_timings IF isfinite(t)]) AS inference_seconds,
        inference_seconds * 1000 / if(test_rows > 0, test_rows, NULL) AS inference_ms_per_sample,
        model_bytes / 1048576 AS model_size_mb
    FROM (${current_results})
    WHERE engineered_features
)
WINDOW run AS (PARTITION BY run_id)
