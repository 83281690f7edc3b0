-- Neighbourhood-by-facility count matrix of the most recent day.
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
lot_src AS (
  SELECT kind, std_day, src_key, name, add_str, add_old AS addr, (CASE WHEN (lat IS NOT NULL AND NOT isnan(lat) AND lat <> 0) THEN lat END) AS lat, (CASE WHEN (lon IS NOT NULL AND NOT isnan(lon) AND lon <> 0) THEN lon END) AS lon
  FROM (SELECT DISTINCT * FROM facilities WHERE kind IN ('SUBWAY', 'ELEMENTARY', 'MIDDLE', 'HIGH_SCHOOL') AND std_day = (SELECT max(std_day) FROM facilities))
  UNION ALL
  SELECT 'CAR_SHARING', std_day, fields['POSITN_CD'], fields['POSITN_NM'], NULL, fields['ADRES'],
         (CASE WHEN (TRY_CAST(fields['LA'] AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(fields['LA'] AS DOUBLE)) AND TRY_CAST(fields['LA'] AS DOUBLE) <> 0) THEN TRY_CAST(fields['LA'] AS DOUBLE) END), (CASE WHEN (TRY_CAST(fields['LO'] AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(fields['LO'] AS DOUBLE)) AND TRY_CAST(fields['LO'] AS DOUBLE) <> 0) THEN TRY_CAST(fields['LO'] AS DOUBLE) END)
  FROM flat WHERE service = 'NanumcarSpotList' AND std_day = (SELECT max(std_day) FROM facilities)
    AND coalesce(fields['ADRES'], '') <> '' AND coalesce(fields['LA'], '') <> '' AND coalesce(fields['LO'], '') <> ''
), lot_rows AS (
  SELECT s.kind, s.std_day, s.src_key, s.name, s.add_str, s.lat, s.lon, d.loc_idx, d.dong_code
  FROM (SELECT *, (CASE WHEN regexp_replace(addr, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(addr, '^\s+|\s+$', '', 'g'), '\s+') END) AS toks FROM lot_src) s JOIN dongs d ON d.gu = s.toks[2] AND d.dong = s.toks[3]
),
geo_kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM facilities WHERE kind IN ('DEPARTMENT_STORE', 'CAFE', 'CON_STORE', 'MCDONALDS', 'STARBUCKS') AND std_day = (SELECT max(std_day) FROM facilities))
  WHERE NOT (kind IN ('CAFE', 'CON_STORE', 'STARBUCKS') AND (add_old IS NULL OR add_old = '' OR add_str IS NULL
             OR add_str = '' OR contains(add_old, '?') OR contains(add_str, '?')))
), geo_rows AS (
  SELECT s.kind, s.std_day, s.src_key, s.name, s.add_str, g.lat, g.lon, d.loc_idx, d.dong_code
  FROM (SELECT *, (CASE WHEN regexp_replace(add_old, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(add_old, '^\s+|\s+$', '', 'g'), '\s+') END) AS toks, (CASE WHEN len((CASE WHEN regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)) >= 4 THEN array_to_string((CASE WHEN regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)[1:4], ' ') END) AS k FROM geo_kept) s
  JOIN dongs d ON d.gu = s.toks[2] AND d.dong = s.toks[3]
  LEFT JOIN gz_first g ON g.road_address = s.k
),
lic_src AS (
  SELECT CASE service WHEN 'LOCALDATA_020301' THEN 'ANIMAL_HSPT' WHEN 'LOCALDATA_103101' THEN 'GOLF'
                      WHEN 'LOCALDATA_104201' THEN 'GYM' ELSE 'KIDS_CAFE' END AS kind,
         std_day, fields['MGTNO'] AS src_key, fields['BPLCNM'] AS name, fields['RDNWHLADDR'] AS add_str, fields['SITEWHLADDR'] AS lot
  FROM flat WHERE service IN ('LOCALDATA_020301', 'LOCALDATA_103101', 'LOCALDATA_104201', 'LOCALDATA_030708')
    AND std_day = (SELECT max(std_day) FROM facilities) AND fields['TRDSTATENM'] = '영업/정상'
    AND coalesce(fields['BPLCNM'], '') <> '' AND coalesce(fields['RDNWHLADDR'], '') <> '' AND coalesce(fields['SITEWHLADDR'], '') <> ''
), lic_rows AS (
  SELECT s.kind, s.std_day, s.src_key, s.name, s.add_str, g.lat, g.lon, d.loc_idx, d.dong_code
  FROM (SELECT *, (CASE WHEN regexp_replace(lot, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\s+') END) AS toks, (CASE WHEN len((CASE WHEN regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)) >= 4 THEN array_to_string((CASE WHEN regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)[1:4], ' ') END) AS k FROM lic_src) s
  JOIN dongs d ON d.gu = s.toks[2] AND d.dong = s.toks[3]
  LEFT JOIN gz_first g ON g.road_address = s.k
),
aca_src AS (
  SELECT 'ACADEMY' AS kind, std_day, fields['ACA_ASNUM'] AS src_key, fields['ACA_NM'] AS name, fields['FA_RDNMA'] AS add_str,
         fields['ADMST_ZONE_NM'] AS gu, (CASE WHEN ends_with(string_split(split_part(split_part(string_split(fields['FA_RDNDA'], '(')[-1], ')', 1), '/', 1), ' ')[-1], '동') OR ends_with(string_split(split_part(split_part(string_split(fields['FA_RDNDA'], '(')[-1], ')', 1), '/', 1), ' ')[-1], '가') THEN string_split(split_part(split_part(string_split(fields['FA_RDNDA'], '(')[-1], ')', 1), '/', 1), ' ')[-1] END) AS dong
  FROM flat WHERE service = 'neisAcademyInfo' AND std_day = (SELECT max(std_day) FROM facilities)
), aca_rows AS (
  SELECT s.kind, s.std_day, s.src_key, s.name, s.add_str, g.lat, g.lon, d.loc_idx, d.dong_code
  FROM (SELECT *, (CASE WHEN len((CASE WHEN regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)) >= 4 THEN array_to_string((CASE WHEN regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)[1:4], ' ') END) AS k FROM aca_src WHERE dong IS NOT NULL) s
  JOIN dongs d ON d.gu = s.gu AND d.dong = s.dong
  LEFT JOIN gz_first g ON g.road_address = s.k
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
),
reg_kept AS (
  SELECT kind, std_day, nullif(src_key, '') AS src_key, nullif(name, '') AS name, nullif(add_str, '') AS add_str,
         nullif(add_old, '') AS add_old
  FROM (SELECT DISTINCT * FROM facilities WHERE kind IN ('POLICE', 'RETAIL', 'PARK') AND std_day = (SELECT max(std_day) FROM facilities)) WHERE kind <> 'RETAIL' OR status = '영업/정상'
), reg_m AS (
  SELECT r.*, g.id AS mid, g.lat AS mlat, g.lon AS mlon,
         CASE WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN g.gu ELSE g.road_gu END AS mgu,
         CASE WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN g.dong ELSE g.road_dong END AS mdong
  FROM (SELECT *, (CASE WHEN len((CASE WHEN regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)) >= 4 THEN array_to_string((CASE WHEN regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(split_part(split_part(add_str, '(', 1), ',', 1), '^\s+|\s+$', '', 'g'), '\s+') END)[1:4], ' ') END) AS k FROM reg_kept) r LEFT JOIN gz_first g ON g.road_address = r.k
), reg_rows AS (
  SELECT x.kind, x.std_day, x.src_key, x.name, x.add_str, x.mlat AS lat, x.mlon AS lon, d.loc_idx, d.dong_code
  FROM (SELECT *, CASE WHEN kind = 'RETAIL' AND mid IS NULL THEN (CASE WHEN regexp_replace(add_old, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(add_old, '^\s+|\s+$', '', 'g'), '\s+') END)[2] ELSE mgu END AS gu2,
               CASE WHEN kind = 'RETAIL' AND mid IS NULL THEN (CASE WHEN regexp_replace(add_old, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(add_old, '^\s+|\s+$', '', 'g'), '\s+') END)[3] ELSE mdong END AS dong2 FROM reg_m) x
  JOIN dongs d ON d.gu = x.gu2 AND d.dong = x.dong2
),
hrs_src AS (
  SELECT kind, std_day, src_key, name, add_str, lat, lon FROM (SELECT DISTINCT * FROM facilities WHERE kind IN ('HOSPITAL') AND std_day = (SELECT max(std_day) FROM facilities))
  UNION ALL
  SELECT 'PHARMACY', std_day, fields['HPID'], fields['DUTYNAME'], fields['DUTYADDR'],
         TRY_CAST(fields['WGS84LAT'] AS DOUBLE), TRY_CAST(fields['WGS84LON'] AS DOUBLE)
  FROM flat WHERE service = 'TbPharmacyOperateInfo' AND std_day = (SELECT max(std_day) FROM facilities)
    AND coalesce(fields['DUTYNAME'], '') <> '' AND coalesce(fields['WGS84LAT'], '') <> '' AND coalesce(fields['WGS84LON'], '') <> ''
), hrs_pts AS (
  SELECT DISTINCT lat, lon FROM hrs_src WHERE (lat IS NOT NULL AND NOT isnan(lat) AND lat <> 0) AND (lon IS NOT NULL AND NOT isnan(lon) AND lon <> 0)
), hrs_near AS (
  SELECT p.lat, p.lon, g.id,
         CASE WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN g.gu ELSE g.road_gu END AS pgu,
         CASE WHEN g.gu IS NOT NULL AND g.dong IS NOT NULL THEN g.dong ELSE g.road_dong END AS pdong,
         2 * 6371008.8 * asin(sqrt(pow(sin(radians(g.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2))) AS distance_m
  FROM hrs_pts p CROSS JOIN gazetteer g
  WHERE 2 * 6371008.8 * asin(sqrt(pow(sin(radians(g.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2))) <= 200
  QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY 2 * 6371008.8 * asin(sqrt(pow(sin(radians(g.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2))), g.id) = 1
), hrs_reason AS (
  SELECT s.*, n.id AS gazetteer_id, d.loc_idx, d.dong_code,
         CASE WHEN NOT ((s.lat IS NOT NULL AND NOT isnan(s.lat) AND s.lat <> 0) AND (s.lon IS NOT NULL AND NOT isnan(s.lon) AND s.lon <> 0)) THEN 'bad_coordinates'
              WHEN n.id IS NULL THEN 'no_point' WHEN d.loc_idx IS NULL THEN 'unknown_dong' END AS reason
  FROM hrs_src s LEFT JOIN hrs_near n ON n.lat = s.lat AND n.lon = s.lon
  LEFT JOIN dongs d ON d.gu = n.pgu AND d.dong = n.pdong
), hrs_rows AS (
  SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM hrs_reason WHERE reason IS NULL
),
col_rows AS (
  SELECT s.kind, s.std_day, s.src_key, s.name, s.gu, d.dong, s.dong_code, d.loc_idx
  FROM (SELECT DISTINCT * FROM facilities WHERE kind IN ('COLIVING') AND std_day = (SELECT max(std_day) FROM facilities)) s JOIN dongs d ON d.gu = s.gu AND d.dong_code = s.dong_code
),
all_rows AS (
  SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM lot_rows
  UNION ALL SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM geo_rows
  UNION ALL SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM lic_rows
  UNION ALL SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM aca_rows
  UNION ALL SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM crd_rows
  UNION ALL SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM road_rows
  UNION ALL SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM reg_rows
  UNION ALL SELECT kind, std_day, src_key, name, add_str, lat, lon, loc_idx, dong_code FROM hrs_rows
  UNION ALL SELECT kind, std_day, src_key, name, NULL, NULL, NULL, loc_idx, dong_code FROM col_rows
),
counts AS (
  SELECT loc_idx, count(*) FILTER (WHERE kind = 'BIKE') AS bike_num, count(*) FILTER (WHERE kind = 'SUBWAY') AS subway_num, count(*) FILTER (WHERE kind = 'BUS') AS bus_num, count(*) FILTER (WHERE kind = 'SAFE_DELIVERY') AS safe_dlvr_num, count(*) FILTER (WHERE kind = 'FIRE_STA') AS fire_num, count(*) FILTER (WHERE kind = 'POLICE') AS police_num, count(*) FILTER (WHERE kind = 'CCTV') AS cctv_num, count(*) FILTER (WHERE kind = 'DEPARTMENT_STORE') AS dptm_num, count(*) FILTER (WHERE kind = 'CAFE') AS cafe_num, count(*) FILTER (WHERE kind = 'CON_STORE') AS con_num, count(*) FILTER (WHERE kind = 'RETAIL') AS retail_num, count(*) FILTER (WHERE kind = 'HOSPITAL') AS hospital_num, count(*) FILTER (WHERE kind = 'PHARMACY') AS pharm_num, count(*) FILTER (WHERE kind = 'ANIMAL_HSPT') AS ani_hspt_num, count(*) FILTER (WHERE kind = 'CAR_SHARING') AS car_shr_num, count(*) FILTER (WHERE kind = 'GOLF') AS golf_num, count(*) FILTER (WHERE kind = 'SPORT_FACILITY') AS sport_num, count(*) FILTER (WHERE kind = 'LEISURE') AS leisure_num, count(*) FILTER (WHERE kind = 'GYM') AS gym_num, count(*) FILTER (WHERE kind = 'ACADEMY') AS academy_num, count(*) FILTER (WHERE kind = 'ELEMENTARY') AS ele_sch_num, count(*) FILTER (WHERE kind = 'MIDDLE') AS mid_sch_num, count(*) FILTER (WHERE kind = 'HIGH_SCHOOL') AS high_sch_num, count(*) FILTER (WHERE kind = 'KINDERGARTEN') AS kinder_num, count(*) FILTER (WHERE kind = 'CHILD_MED') AS child_med_num, count(*) FILTER (WHERE kind = 'KIDS_CAFE') AS kids_num, count(*) FILTER (WHERE kind = 'MCDONALDS') AS mc_num, count(*) FILTER (WHERE kind = 'STARBUCKS') AS starbucks_num, count(*) FILTER (WHERE kind = 'VEGAN') AS vegan_num, count(*) FILTER (WHERE kind = 'PARK') AS park_num
  FROM all_rows GROUP BY loc_idx
), noise AS (
  SELECT m.dong_code, sum(coalesce(x.noise_vibr, 0)) AS noise_vibration_num
  FROM (SELECT DISTINCT * FROM district_stats) x
  JOIN (SELECT gu, min(loc_idx) AS anchor FROM dongs GROUP BY gu) a ON a.gu = x.gu
  JOIN dongs ad ON ad.loc_idx = a.anchor
  JOIN dongs m ON m.si_do = ad.si_do AND m.gu = ad.gu
  WHERE date_trunc('month', x.std_day) = date_trunc('month', (SELECT max(std_day) FROM facilities))
  GROUP BY m.dong_code
), matrix AS (
  SELECT (SELECT max(std_day) FROM facilities) AS std_day, d.dong_code, d.gu, d.dong,
         coalesce(c.bike_num, 0) AS bike_num, coalesce(c.subway_num, 0) AS subway_num, coalesce(c.bus_num, 0) AS bus_num, coalesce(c.safe_dlvr_num, 0) AS safe_dlvr_num, coalesce(c.fire_num, 0) AS fire_num, coalesce(c.police_num, 0) AS police_num, coalesce(c.cctv_num, 0) AS cctv_num, coalesce(c.dptm_num, 0) AS dptm_num, coalesce(c.cafe_num, 0) AS cafe_num, coalesce(c.con_num, 0) AS con_num, coalesce(c.retail_num, 0) AS retail_num, coalesce(c.hospital_num, 0) AS hospital_num, coalesce(c.pharm_num, 0) AS pharm_num, coalesce(c.ani_hspt_num, 0) AS ani_hspt_num, coalesce(c.car_shr_num, 0) AS car_shr_num, coalesce(c.golf_num, 0) AS golf_num, coalesce(c.sport_num, 0) AS sport_num, coalesce(c.leisure_num, 0) AS leisure_num, coalesce(c.gym_num, 0) AS gym_num, coalesce(c.academy_num, 0) AS academy_num, coalesce(c.ele_sch_num, 0) AS ele_sch_num, coalesce(c.mid_sch_num, 0) AS mid_sch_num, coalesce(c.high_sch_num, 0) AS high_sch_num, coalesce(c.kinder_num, 0) AS kinder_num, coalesce(c.child_med_num, 0) AS child_med_num, coalesce(c.kids_num, 0) AS kids_num, coalesce(c.mc_num, 0) AS mc_num, coalesce(c.starbucks_num, 0) AS starbucks_num, coalesce(c.vegan_num, 0) AS vegan_num, coalesce(c.park_num, 0) AS park_num,
         coalesce(n.noise_vibration_num, 0) AS noise_vibration_num
  FROM dongs d LEFT JOIN counts c ON c.loc_idx = d.loc_idx LEFT JOIN noise n ON n.dong_code = d.dong_code
)
SELECT * FROM matrix
