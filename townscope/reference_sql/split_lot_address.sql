-- Lot addresses split on runs of white space into province, district and neighbourhood tokens.
WITH trimmed AS (
  SELECT src_key, std_day, add_old, regexp_replace(add_old, '^\s+|\s+$', '', 'g') AS tr
  FROM facilities WHERE add_old IS NOT NULL
), tokens AS (
  SELECT *, CASE WHEN tr = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tr, '\s+') END AS toks FROM trimmed
)
SELECT src_key, std_day, add_old, toks[1] AS si_do, toks[2] AS gu, toks[3] AS dong FROM tokens
