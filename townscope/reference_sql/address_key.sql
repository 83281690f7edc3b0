-- Lookup key of each distinct road address: its first four tokens, cut before '(' and ','.
WITH d AS (SELECT DISTINCT add_str FROM facilities WHERE add_str IS NOT NULL),
cut AS (
  SELECT add_str, regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') AS tr FROM d
), tokens AS (
  SELECT add_str, CASE WHEN tr = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tr, '\s+') END AS toks FROM cut
)
SELECT add_str, CASE WHEN len(toks) >= 4 THEN array_to_string(toks[1:4], ' ') END AS addr_key FROM tokens
