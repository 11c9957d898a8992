SELECT run_id, model_key, epoch, list_filter([COLUMNS('_loss$')], lambda loss: isfinite(loss))[1]
FROM loss_records
QUALIFY row_number() OVER (
    PARTITION BY run_id, model_key, epoch ORDER BY written_at DESC, record_id DESC
) = 1
