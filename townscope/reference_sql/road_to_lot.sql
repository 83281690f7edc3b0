-- Road-address keys translated to the lot address of the smallest-id point that has one.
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
  SELECT road_address, min(id) AS id FROM gazetteer WHERE lot_address IS NOT NULL GROUP BY road_address
), lot AS (
  SELECT k.addr_key, g.id, g.lot_address,
         CASE WHEN regexp_replace(g.lot_address, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(g.lot_address, '^\s+|\s+$', '', 'g'), '\s+') END AS toks
  FROM k JOIN first_id f ON f.road_address = k.addr_key JOIN gazetteer g ON g.id = f.id
)
SELECT addr_key, id AS gazetteer_id, lot_address, toks[2] AS gu, toks[3] AS dong FROM lot
