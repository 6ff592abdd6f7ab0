-- Token rows in text order with the sentence key carried down and a usability status.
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
)
SELECT seq::BIGINT AS seq, file, row_no, sentence_key, word, pos, status FROM t
