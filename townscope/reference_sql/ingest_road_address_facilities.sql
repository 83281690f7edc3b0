-- Road-address facilities located through the matching lot address.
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
road_src AS (
  SELECT kind, std_day, src_key, name, add_str AS addr, NULL::DOUBLE AS glat, NULL::DOUBLE AS glon FROM (SELECT DISTINCT * FROM facilities WHERE kind IN ('LEISURE') AND std_day = (SELECT max(std_day) FROM facilities))
  UNION ALL
  SELECT CASE service WHEN 'bikeStationMaster' THEN 'BIKE' WHEN 'ChildCareInfo' THEN 'KINDERGARTEN' ELSE 'VEGAN' END, std_day,
         CASE service WHEN 'bikeStationMaster' THEN fields['RENT_ID'] WHEN 'ChildCareInfo' THEN fields['STCODE'] ELSE fields['CRTFC_UPSO_MGT_SNO'] END, CASE service WHEN 'bikeStationMaster' THEN NULL WHEN 'ChildCareInfo' THEN fields['CRNAME'] ELSE fields['UPSO_NM'] END,
         CASE service WHEN 'bikeStationMaster' THEN fields['STATN_ADDR1'] WHEN 'ChildCareInfo' THEN fields['CRADDR'] ELSE (CASE WHEN contains(fields['RDN_CODE_NM'], fields['CGG_CODE']) THEN array_to_string(list_concat(string_split(fields['RDN_CODE_NM'], ' ')[1:1], [fields['CGG_CODE_NM']], string_split(fields['RDN_CODE_NM'], ' ')[3:]), ' ') ELSE fields['RDN_CODE_NM'] END) END,
         CASE service WHEN 'bikeStationMaster' THEN (CASE WHEN (TRY_CAST(fields['STATN_LAT'] AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(fields['STATN_LAT'] AS DOUBLE)) AND TRY_CAST(fields['STATN_LAT'] AS DOUBLE) <> 0) THEN TRY_CAST(fields['STATN_LAT'] AS DOUBLE) END) WHEN 'ChildCareInfo' THEN NULL ELSE (CASE WHEN (TRY_CAST(fields['Y_DNTS'] AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(fields['Y_DNTS'] AS DOUBLE)) AND TRY_CAST(fields['Y_DNTS'] AS DOUBLE) <> 0) THEN TRY_CAST(fields['Y_DNTS'] AS DOUBLE) END) END,
         CASE service WHEN 'bikeStationMaster' THEN (CASE WHEN (TRY_CAST(fields['STATN_LNT'] AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(fields['STATN_LNT'] AS DOUBLE)) AND TRY_CAST(fields['STATN_LNT'] AS DOUBLE) <> 0) THEN TRY_CAST(fields['STATN_LNT'] AS DOUBLE) END) WHEN 'ChildCareInfo' THEN NULL ELSE (CASE WHEN (TRY_CAST(fields['X_CNTS'] AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(fields['X_CNTS'] AS DOUBLE)) AND TRY_CAST(fields['X_CNTS'] AS DOUBLE) <> 0) THEN TRY_CAST(fields['X_CNTS'] AS DOUBLE) END) END
  FROM flat WHERE service IN ('bikeStationMaster', 'ChildCareInfo', 'CrtfcUpsoInfo') AND std_day = (SELECT max(std_day) FROM facilities)
    AND (service <> 'ChildCareInfo' OR fields['CRSTATUSNAME'] = '정상')
), road_rows AS (
  SELECT s.kind, s.std_day, s.src_key, s.name, s.addr AS add_str,
         CASE WHEN s.kind IN ('BIKE', 'VEGAN') THEN s.glat ELSE g.lat END AS lat,
         CASE WHEN s.kind IN ('BIKE', 'VEGAN') THEN s.glon ELSE g.lon END AS lon, d.loc_idx, d.dong_code
  FROM (SELECT *, (CASE WHEN len((CASE WHEN regexp_replace(split_part(split_part(addr, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(addr, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)) >= 4 THEN array_to_string((CASE WHEN regexp_replace(split_part(split_part(addr, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(addr, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)[1:4], ' ') END) AS k FROM road_src) s
  JOIN gz_first_lot g ON g.road_address = s.k
  JOIN dongs d ON d.gu = (CASE WHEN regexp_replace(g.lot_address, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(g.lot_address, '^\s+|\s+$', '', 'g'), '\s+') END)[2] AND d.dong = (CASE WHEN regexp_replace(g.lot_address, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(g.lot_address, '^\s+|\s+$', '', 'g'), '\s+') END)[3]
)
SELECT kind, CASE kind WHEN 'BIKE' THEN 'A111' WHEN 'SUBWAY' THEN 'A112' WHEN 'BUS' THEN 'A113' WHEN 'SAFE_DELIVERY' THEN 'B111' WHEN 'FIRE_STA' THEN 'B112' WHEN 'POLICE' THEN 'B113' WHEN 'CCTV' THEN 'B114' WHEN 'DEPARTMENT_STORE' THEN 'C111' WHEN 'CAFE' THEN 'C112' WHEN 'CON_STORE' THEN 'C113' WHEN 'RETAIL' THEN 'C114' WHEN 'HOSPITAL' THEN 'D111' WHEN 'PHARMACY' THEN 'D112' WHEN 'ANIMAL_HSPT' THEN 'F111' WHEN 'CAR_SHARING' THEN 'F121' WHEN 'GOLF' THEN 'F122' WHEN 'SPORT_FACILITY' THEN 'F123' WHEN 'LEISURE' THEN 'F124' WHEN 'GYM' THEN 'F125' WHEN 'ACADEMY' THEN 'G111' WHEN 'ELEMENTARY' THEN 'G112' WHEN 'MIDDLE' THEN 'G113' WHEN 'HIGH_SCHOOL' THEN 'G114' WHEN 'KINDERGARTEN' THEN 'G121' WHEN 'CHILD_MED' THEN 'G122' WHEN 'KIDS_CAFE' THEN 'G131' WHEN 'MCDONALDS' THEN 'H111' WHEN 'STARBUCKS' THEN 'H112' WHEN 'VEGAN' THEN 'H113' WHEN 'PARK' THEN 'I111' WHEN 'COLIVING' THEN 'J111' END AS cate_code, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM road_rows
