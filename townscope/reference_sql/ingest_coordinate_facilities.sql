-- Coordinate-only facilities located by the nearest address point (brute force).
WITH parsed AS (
  SELECT page_id, portal, service, std_day, page_no, fetched_at, body,
         CASE WHEN json_valid(body) THEN json_extract(body::JSON, '$."' || service || '"') END AS svc,
         CASE WHEN json_valid(body) THEN json_extract_string(body::JSON, '$.RESULT.CODE') END AS top_code
  FROM api_pages
), flagged AS (
  SELECT *,
         coalesce(svc IS NOT NULL AND json_extract_string(svc, '$.RESULT.CODE') = 'INFO-000', false) AS has_data,
         coalesce(top_code = 'INFO-200', false) OR coalesce(json_extract_string(svc, '$.RESULT.CODE') = 'INFO-200', false) AS no_data
  FROM parsed
), chosen AS (
  SELECT * FROM flagged WHERE has_data OR no_data
  QUALIFY row_number() OVER (PARTITION BY portal, service, std_day, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
), listed AS (
  SELECT portal, service, std_day, page_no, json_extract(svc, '$.row')::JSON[] AS rows FROM chosen WHERE has_data
), flat AS (
  SELECT portal, service, std_day, page_no, pos AS row_pos, json_transform(rows[pos], '"MAP(VARCHAR, VARCHAR)"') AS fields
  FROM (SELECT *, unnest(generate_series(1, len(rows))) AS pos FROM listed)
),
gz_first AS (
  SELECT g.* FROM gazetteer g JOIN (SELECT road_address, min(id) AS id FROM gazetteer GROUP BY road_address) f ON f.id = g.id
), gz_first_lot AS (
  SELECT g.* FROM gazetteer g
  JOIN (SELECT road_address, min(id) AS id FROM gazetteer WHERE lot_address IS NOT NULL GROUP BY road_address) f ON f.id = g.id
),
crd_src AS (
  SELECT kind, std_day, src_key, CASE WHEN kind <> 'CCTV' THEN name END AS name, add_str, lat, lon
  FROM (SELECT DISTINCT * FROM facilities WHERE kind IN ('FIRE_STA', 'CCTV', 'SPORT_FACILITY') AND std_day = (SELECT max(std_day) FROM facilities))
  UNION ALL
  SELECT CASE service WHEN 'busStopLocationXyInfo' THEN 'BUS' WHEN 'safeOpenBox' THEN 'SAFE_DELIVERY' ELSE 'CHILD_MED' END, std_day, CASE service WHEN 'busStopLocationXyInfo' THEN fields['STOP_NO'] WHEN 'safeOpenBox' THEN NULL ELSE NULL END,
         CASE service WHEN 'busStopLocationXyInfo' THEN fields['STOP_NM'] WHEN 'safeOpenBox' THEN fields['ANSIMINM'] ELSE fields['CLTUR_EVENT_ETC_NM'] END, CASE service WHEN 'busStopLocationXyInfo' THEN NULL WHEN 'safeOpenBox' THEN NULL ELSE fields['BASS_ADRES'] END,
         TRY_CAST(CASE service WHEN 'busStopLocationXyInfo' THEN fields['YCODE'] WHEN 'safeOpenBox' THEN fields['WGSXPT'] ELSE fields['Y_CRDNT_VALUE'] END AS DOUBLE),
         TRY_CAST(CASE service WHEN 'busStopLocationXyInfo' THEN fields['XCODE'] WHEN 'safeOpenBox' THEN fields['WGSYPT'] ELSE fields['X_CRDNT_VALUE'] END AS DOUBLE)
  FROM flat WHERE service IN ('busStopLocationXyInfo', 'safeOpenBox', 'TnFcltySttusInfo10074') AND std_day = (SELECT max(std_day) FROM facilities)
), crd_pts AS (
  SELECT DISTINCT lat, lon FROM crd_src WHERE (lat IS NOT NULL AND NOT isnan(lat) AND lat <> 0) AND (lon IS NOT NULL AND NOT isnan(lon) AND lon <> 0)
), crd_near AS (
  SELECT p.lat, p.lon, g.id,
         CASE WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN g.gu ELSE g.road_gu END AS pgu,
         CASE WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN g.dong ELSE g.road_dong END AS pdong,
         2 * 6371008.8 * asin(sqrt(pow(sin(radians(g.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2))) AS distance_m
  FROM crd_pts p CROSS JOIN gazetteer g
  WHERE 2 * 6371008.8 * asin(sqrt(pow(sin(radians(g.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2))) <= 200
  QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY 2 * 6371008.8 * asin(sqrt(pow(sin(radians(g.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2))), g.id) = 1
), crd_reason AS (
  SELECT s.*, n.id AS gazetteer_id, d.loc_idx, d.dong_code,
         CASE WHEN NOT ((s.lat IS NOT NULL AND NOT isnan(s.lat) AND s.lat <> 0) AND (s.lon IS NOT NULL AND NOT isnan(s.lon) AND s.lon <> 0)) THEN 'bad_coordinates'
              WHEN n.id IS NULL THEN 'no_point' WHEN d.loc_idx IS NULL THEN 'unknown_dong' END AS reason
  FROM crd_src s LEFT JOIN crd_near n ON n.lat = s.lat AND n.lon = s.lon
  LEFT JOIN dongs d ON d.gu = n.pgu AND d.dong = n.pdong
), crd_rows AS (
  SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM crd_reason WHERE reason IS NULL
)
SELECT kind, CASE kind WHEN 'BIKE' THEN 'A111' WHEN 'SUBWAY' THEN 'A112' WHEN 'BUS' THEN 'A113' WHEN 'SAFE_DELIVERY' THEN 'B111' WHEN 'FIRE_STA' THEN 'B112' WHEN 'POLICE' THEN 'B113' WHEN 'CCTV' THEN 'B114' WHEN 'DEPARTMENT_STORE' THEN 'C111' WHEN 'CAFE' THEN 'C112' WHEN 'CON_STORE' THEN 'C113' WHEN 'RETAIL' THEN 'C114' WHEN 'HOSPITAL' THEN 'D111' WHEN 'PHARMACY' THEN 'D112' WHEN 'ANIMAL_HSPT' THEN 'F111' WHEN 'CAR_SHARING' THEN 'F121' WHEN 'GOLF' THEN 'F122' WHEN 'SPORT_FACILITY' THEN 'F123' WHEN 'LEISURE' THEN 'F124' WHEN 'GYM' THEN 'F125' WHEN 'ACADEMY' THEN 'G111' WHEN 'ELEMENTARY' THEN 'G112' WHEN 'MIDDLE' THEN 'G113' WHEN 'HIGH_SCHOOL' THEN 'G114' WHEN 'KINDERGARTEN' THEN 'G121' WHEN 'CHILD_MED' THEN 'G122' WHEN 'KIDS_CAFE' THEN 'G131' WHEN 'MCDONALDS' THEN 'H111' WHEN 'STARBUCKS' THEN 'H112' WHEN 'VEGAN' THEN 'H113' WHEN 'PARK' THEN 'I111' WHEN 'COLIVING' THEN 'J111' END AS cate_code, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM crd_rows
