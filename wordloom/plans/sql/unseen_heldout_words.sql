-- Held-out sentences with words missing from the training head's word index.
WITH d AS (
  SELECT DISTINCT ON (file, row_no) file, row_no, sentence_key, word, pos FROM token_rows
), r AS (
  SELECT *, row_number() OVER (ORDER BY file, row_no) - 1 AS seq FROM d
), f AS (
  SELECT seq, file, row_no,
         last_value(sentence_key IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sentence_key,
         word, pos
  FROM r
), t AS (
  SELECT seq, file, row_no, sentence_key, word, pos,
         CASE WHEN sentence_key IS NULL THEN 'no_sentence'
              WHEN word IS NULL THEN 'null_word'
              WHEN pos IS NULL THEN 'null_tag'
              ELSE 'ok' END AS status
  FROM f
), s AS (
  SELECT sentence_key,
         list(word ORDER BY seq) AS words,
         list(CASE WHEN pos IN ('.', '``', '$', ';', '''', ':', '(', ')', ',') THEN '<UNK>' ELSE pos END ORDER BY seq) AS tags,
         count(*)::INTEGER AS n_tokens
  FROM t WHERE status = 'ok' GROUP BY sentence_key
), sr AS (
  SELECT sentence_key, (row_number() OVER (ORDER BY sentence_key) - 1)::BIGINT AS rank, words, tags, n_tokens FROM s
), tr AS (SELECT * FROM sr WHERE rank < floor((SELECT count(*) FROM sr)::DOUBLE * 0.81)),
head AS (SELECT * FROM tr WHERE rank < floor((SELECT count(*) FROM tr)::DOUBLE * 0.2)),
idx AS (SELECT DISTINCT unnest(words) AS word FROM head),
te AS (SELECT sentence_key, unnest(words) AS word, unnest(generate_series(0, len(words) - 1)) AS pos FROM sr WHERE rank >= (SELECT count(*) FROM tr)),
un AS (SELECT sentence_key, word, min(pos) AS first, count(*) AS n FROM te WHERE word NOT IN (SELECT word FROM idx) GROUP BY sentence_key, word)
SELECT sentence_key, list(word ORDER BY first) AS unseen, sum(n)::INTEGER AS n_unseen FROM un GROUP BY sentence_key
