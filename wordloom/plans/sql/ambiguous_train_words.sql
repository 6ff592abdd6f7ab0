-- Lower-cased train words seen with more than one fine tag, tags by falling count.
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
), tw AS (
  SELECT lower(unnest(words)) AS token FROM s WHERE split = 'train'
), wc AS (
  SELECT token, count(*) AS freq FROM tw WHERE token NOT IN ('<unk>', '<pad>') GROUP BY token HAVING count(*) >= 2
), wv AS (
  SELECT '<unk>' AS token, 0 AS id, 0 AS freq UNION ALL SELECT '<pad>', 1, 0
  UNION ALL SELECT token, (row_number() OVER (ORDER BY freq DESC, token) + 1)::INTEGER, freq FROM wc
), tc AS (
  SELECT tag, count(*) AS freq FROM (SELECT unnest(ptbtags) AS tag FROM s WHERE split = 'train') WHERE tag <> '<pad>' GROUP BY tag
), tv AS (
  SELECT '<pad>' AS tag, 0 AS id, 0 AS freq
  UNION ALL SELECT tag, row_number() OVER (ORDER BY freq DESC, tag)::INTEGER, freq FROM tc
), tok AS (
  SELECT split, file, first_line_no, unnest(generate_series(0, len(words) - 1))::INTEGER AS pos,
         lower(unnest(words)) AS word, unnest(udtags) AS udtag, unnest(ptbtags) AS tag FROM s
)
, pt AS (
  SELECT word, tag, count(*) AS n FROM tok WHERE split = 'train' GROUP BY word, tag
)
SELECT word, count(*)::INTEGER AS n_tags, sum(n)::BIGINT AS tokens,
       list(tag ORDER BY n DESC, tag) AS tags, list(n ORDER BY n DESC, tag)::BIGINT[] AS tag_tokens
FROM pt GROUP BY word HAVING count(*) > 1
