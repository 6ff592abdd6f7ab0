-- Perplexity per language-model run, epoch and split from the latest row of every logged batch.
WITH d AS (
  SELECT DISTINCT * FROM run_batches
), b AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split, batch_no ORDER BY logged_at DESC) = 1
), m AS (
  SELECT run_id, epoch, split, sum(n_tokens)::BIGINT AS tokens,
         CASE WHEN count(loss) > 0 THEN sum(loss * n_tokens) FILTER (WHERE loss IS NOT NULL) / sum(n_tokens) FILTER (WHERE loss IS NOT NULL) END AS loss
  FROM b WHERE model = 'language_model' GROUP BY run_id, epoch, split
)
SELECT run_id, epoch, split, tokens, loss, exp(loss) AS perplexity FROM m
