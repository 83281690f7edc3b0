-- Neighbourhood statistics, duplicates once, with the matched key; an area of 0 becomes NULL.
WITH stats AS (SELECT DISTINCT * FROM dong_stats)
SELECT s.std_day, s.si_do, s.gu, s.dong, s.dong_code, s.num_popu, s.age_20_24, s.age_25_29, s.age_30_34,
       s.age_35_39, CASE WHEN s.area_km2 = 0 THEN NULL ELSE s.area_km2 END AS area_km2, s.density,
       d.loc_idx, d.dong_code AS matched_code
FROM stats s LEFT JOIN dongs d ON d.gu = s.gu AND d.dong = s.dong
