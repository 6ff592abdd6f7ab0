-- Distinct collapsed tags of the sentences, flagged when in the fixed 37-tag list.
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
), fx(tag, id) AS (VALUES ('PRP$',0),('WP$',1),('JJR',2),('VBP',3),('FW',4),('IN',5),('NNS',6),('VBD',7),('VBG',8),('LRB',9),('WP',10),('RP',11),('NNP',12),('JJS',13),('PDT',14),('RBS',15),('PRP',16),('DT',17),('CD',18),('NN',19),('VBN',20),('TO',21),('EX',22),('POS',23),('RB',24),('CC',25),('RRB',26),('WDT',27),('UH',28),('<UNK>',29),('NNPS',30),('RBR',31),('JJ',32),('WRB',33),('VBZ',34),('VB',35),('MD',36))
SELECT DISTINCT u.tag, u.tag IN (SELECT tag FROM fx) AS in_fixed_list FROM (SELECT unnest(tags) AS tag FROM sr) u
