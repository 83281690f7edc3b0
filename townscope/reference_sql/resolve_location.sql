-- Lot-address district and neighbourhood tokens swapped for the neighbourhood key.
WITH trimmed AS (
  SELECT src_key, std_day, regexp_replace(add_old, '^\s+|\s+$', '', 'g') AS tr
  FROM facilities WHERE add_old IS NOT NULL
), tokens AS (
  SELECT *, CASE WHEN tr = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tr, '\s+') END AS toks FROM trimmed
)
SELECT t.src_key, t.std_day, t.toks[2] AS gu, t.toks[3] AS dong, d.loc_idx, d.dong_code
FROM tokens t JOIN dongs d ON d.gu = t.toks[2] AND d.dong = t.toks[3]
