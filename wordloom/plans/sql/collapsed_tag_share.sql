-- Token count and share of all tokens per collapsed tag.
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
), u AS (SELECT unnest(tags) AS tag FROM sr)
SELECT tag, count(*)::BIGINT AS count, count(*)::DOUBLE / (SELECT count(*) FROM u) AS share FROM u GROUP BY tag
