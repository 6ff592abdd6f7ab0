-- Each corpus file's text rebuilt from its words, <eos> as a newline.
WITH l AS (
  SELECT DISTINCT split, file, line_no, line FROM corpus_lines
), w AS (
  SELECT split, file, line_no, list_append(regexp_extract_all(line, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), '<eos>') AS words FROM l
), o AS (
  SELECT file, line_no, unnest(words) AS word, unnest(generate_series(0, len(words) - 1)) AS p FROM w WHERE split = 'train'
), g AS (
  SELECT word, (row_number() OVER (ORDER BY file, line_no, p) - 1)::BIGINT AS gpos FROM o
), v AS (
  SELECT word AS token, (row_number() OVER (ORDER BY min(gpos)) - 1)::INTEGER AS id, count(*)::BIGINT AS freq FROM g GROUP BY word
), st AS (
  SELECT g.gpos, v.id AS token_id FROM g JOIN v ON v.token = g.word
), nl AS (
  SELECT count(*) // 20 AS L FROM st
), ln AS (
  SELECT (gpos // L)::INTEGER AS lane, (gpos % L)::BIGINT AS col, token_id FROM st, nl WHERE L > 0 AND gpos < 20 * L
)
SELECT split, file, string_agg(array_to_string(list_transform(words, lambda x: CASE WHEN x = '<eos>' THEN chr(10) ELSE x || ' ' END), ''), '' ORDER BY line_no) AS text FROM w GROUP BY split, file
