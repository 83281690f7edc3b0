-- District and neighbourhood of each road-address key: lot record when complete, else road record.
WITH cut AS (
  SELECT regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') AS tr
  FROM facilities WHERE add_str IS NOT NULL
), tokens AS (
  SELECT CASE WHEN tr = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tr, '\s+') END AS toks FROM cut
), keyed AS (
  SELECT CASE WHEN len(toks) >= 4 THEN array_to_string(toks[1:4], ' ') END AS addr_key FROM tokens
), k AS (
  SELECT DISTINCT addr_key FROM keyed WHERE addr_key IS NOT NULL
), first_id AS (
  SELECT road_address, min(id) AS id FROM gazetteer GROUP BY road_address
)
SELECT k.addr_key, g.id AS gazetteer_id,
       CASE WHEN g.id IS NULL THEN NULL WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN g.gu ELSE g.road_gu END AS gu,
       CASE WHEN g.id IS NULL THEN NULL WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN g.dong ELSE g.road_dong END AS dong,
       CASE WHEN g.id IS NULL THEN NULL WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN 'lot' ELSE 'road' END AS source
FROM k LEFT JOIN first_id f ON f.road_address = k.addr_key LEFT JOIN gazetteer g ON g.id = f.id
