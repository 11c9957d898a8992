SELECT
    run_id,
    model_key,
    first(epoch ORDER BY val_loss, epoch) AS best_epoch,
    min(val_loss) AS best_val_loss,
    first(train_loss ORDER BY val_loss, epoch) AS train_loss_at_best,
    max(epoch) AS last_epoch,
    last(val_loss ORDER BY epoch) AS last_val_loss,
    last_val_loss - best_val_loss AS val_loss_rise
FROM (${current_losses})
WHERE val_loss IS NOT NULL
GROUP BY run_id, model_key
