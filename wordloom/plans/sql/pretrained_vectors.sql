-- One vector per token from valid lines, the smallest line number winning.
WITH p AS (
  SELECT line_no, string_split(line, ' ') AS parts FROM vector_lines
), c AS (
  SELECT line_no, parts[1] AS token, parts[2:] AS nums FROM p
), ok AS (
  SELECT line_no, token, nums FROM c
  WHERE len(nums) = 100
    AND len(list_filter(nums, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
), w AS (
  SELECT token, min(line_no) AS line_no FROM ok GROUP BY token
)
SELECT w.token, w.line_no, list_transform(ok.nums, lambda x: x::FLOAT) AS vector FROM w JOIN ok USING (token, line_no)
