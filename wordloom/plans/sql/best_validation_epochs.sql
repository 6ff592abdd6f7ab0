-- Validation-loss improvements per run and the earliest epoch with the minimum loss.
WITH d AS (
  SELECT DISTINCT * FROM run_batches
), b AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split, batch_no ORDER BY logged_at DESC) = 1
), m AS (
  SELECT run_id, epoch,
         CASE WHEN count(loss) > 0 THEN sum(loss * n_tokens) FILTER (WHERE loss IS NOT NULL) / sum(n_tokens) FILTER (WHERE loss IS NOT NULL) END AS loss
  FROM b WHERE split = 'valid' GROUP BY run_id, epoch
), n AS (
  SELECT *, CASE WHEN loss IS NOT NULL AND NOT isnan(loss) THEN loss END AS num FROM m
), w AS (
  SELECT *, min(num) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
         min(num) OVER (PARTITION BY run_id) AS runmin FROM n
), x AS (
  SELECT *, min(CASE WHEN num = runmin THEN epoch END) OVER (PARTITION BY run_id) AS best FROM w
)
SELECT run_id, epoch, loss, (num IS NOT NULL AND (prev IS NULL OR num < prev)) AS improved, coalesce(epoch = best, false) AS is_best FROM x
