-- Neighbourhoods requested by detail and listing pages, with counts and map centres.
WITH v AS (
  SELECT DISTINCT value FROM request_log
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), r AS (
  SELECT value->'parameter'->'gu'->>0 AS gu, value->'parameter'->'dong'->>0 AS dong
  FROM v WHERE value->>'url' IN ('/dongDetail', '/facility_info')
), c AS (
  SELECT gu, dong, count(*) AS requests FROM r WHERE gu IS NOT NULL AND dong IS NOT NULL GROUP BY gu, dong
)
SELECT c.gu, c.dong, c.requests, d.dong_code, d.lat, d.lon
FROM c LEFT JOIN dongs d ON d.gu = c.gu AND d.dong = c.dong
