-- Per split, sentences ranked by length, file and first line, 128 to a batch.
WITH l AS (
  SELECT DISTINCT split, file, line_no, regexp_replace(line, '\r$', '') AS line FROM treebank_lines
), m AS (
  SELECT *, max(CASE WHEN line = '' THEN line_no END)
              OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM l
), tl AS (
  SELECT split, file, coalesce(seg, -1) AS seg, line_no, string_split(line, chr(9)) AS f FROM m WHERE line <> ''
), ps AS (
  SELECT split, file, min(line_no) AS first_line_no,
         list(f[1] ORDER BY line_no) AS words, list(f[2] ORDER BY line_no) AS udtags,
         list(f[3] ORDER BY line_no) AS ptbtags, bool_or(len(f) <> 3) AS malformed
  FROM tl GROUP BY split, file, seg
), s AS (
  SELECT split, file, first_line_no, words, udtags, ptbtags FROM ps WHERE NOT malformed
)
SELECT split, file, first_line_no, len(words)::INTEGER AS length,
       ((row_number() OVER (PARTITION BY split ORDER BY len(words), file, first_line_no) - 1) // 128)::BIGINT AS batch_id FROM s
