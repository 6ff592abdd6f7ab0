-- Loss and accuracy per run, epoch and split from the latest row of every logged batch.
WITH d AS (
  SELECT DISTINCT * FROM run_batches
), b AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split, batch_no ORDER BY logged_at DESC) = 1
)
SELECT run_id, epoch, split, any_value(model) AS model, count(*)::BIGINT AS batches, sum(n_tokens)::BIGINT AS tokens,
       CASE WHEN count(loss) > 0 THEN sum(loss * n_tokens) FILTER (WHERE loss IS NOT NULL) / sum(n_tokens) FILTER (WHERE loss IS NOT NULL) END AS loss,
       avg(loss) AS batch_loss,
       CASE WHEN any_value(model) <> 'language_model' AND sum(n_tokens) > 0 THEN sum(n_correct)::DOUBLE / sum(n_tokens) END AS accuracy
FROM b GROUP BY run_id, epoch, split
