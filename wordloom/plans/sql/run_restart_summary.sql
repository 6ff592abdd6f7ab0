-- Per run: last epoch, epochs with batches logged again at another time, first epoch with a NaN loss.
WITH d AS (
  SELECT DISTINCT * FROM run_batches
), r AS (
  SELECT run_id, epoch FROM d GROUP BY run_id, epoch, split, batch_no HAVING count(DISTINCT logged_at) > 1
), re AS (
  SELECT run_id, list(DISTINCT epoch ORDER BY epoch) AS eps FROM r GROUP BY run_id
)
SELECT d.run_id, any_value(d.model) AS model, max(d.epoch) AS last_epoch,
       coalesce(any_value(re.eps), []::INTEGER[]) AS restarted_epochs,
       min(d.epoch) FILTER (WHERE isnan(d.loss)) AS diverged_epoch
FROM d LEFT JOIN re USING (run_id) GROUP BY d.run_id
