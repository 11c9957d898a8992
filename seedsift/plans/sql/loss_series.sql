SELECT
    run_id,
    model_key,
    count(*)::INT AS epoch_count,
    list(epoch ORDER BY epoch) AS epochs,
    list(train_loss ORDER BY epoch) AS train_losses,
    list(val_loss ORDER BY epoch) AS val_losses
FROM (${current_losses})
GROUP BY run_id, model_key
