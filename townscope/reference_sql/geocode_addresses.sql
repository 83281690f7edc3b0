-- Coordinates of the smallest-id gazetteer point of each road-address key; misses kept.
WITH cut AS (
  SELECT regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') AS tr
  FROM facilities WHERE add_str IS NOT NULL
), tokens AS (
  SELECT CASE WHEN tr = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tr, '\s+') END AS toks FROM cut
), keyed AS (
  SELECT CASE WHEN len(toks) >= 4 THEN array_to_string(toks[1:4], ' ') END AS addr_key FROM tokens
), counts AS (
  SELECT addr_key, count(*) AS facility_rows FROM keyed WHERE addr_key IS NOT NULL GROUP BY addr_key
), first_id AS (
  SELECT road_address, min(id) AS id FROM gazetteer GROUP BY road_address
)
SELECT c.addr_key, c.facility_rows, g.id AS gazetteer_id, g.lat, g.lon
FROM counts c LEFT JOIN first_id f ON f.road_address = c.addr_key LEFT JOIN gazetteer g ON g.id = f.id
