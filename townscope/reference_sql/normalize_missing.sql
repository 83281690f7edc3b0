-- Facility rows with '' turned into NULL in text columns and NaN into NULL in coordinates.
SELECT nullif(src_key, '') AS src_key, nullif(kind, '') AS kind, std_day, loaded_at, nullif(name, '') AS name,
       nullif(sub_type, '') AS sub_type, nullif(add_old, '') AS add_old, nullif(add_str, '') AS add_str,
       nullif(status, '') AS status, nullif(gu, '') AS gu, nullif(dong, '') AS dong, dong_code,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon
FROM facilities
