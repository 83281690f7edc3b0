SELECT DISTINCT s.std_day, d.si_do_code, d.si_do, d.gu_code, d.gu, d.dong_code, d.dong, s.num_popu,
       nullif(s.area_km2, 0) AS area_km2
FROM dong_stats s
JOIN dongs d ON d.gu = s.gu AND d.dong = s.dong
WHERE date_trunc('month', s.std_day) = date_trunc('month', (SELECT max(std_day) FROM facilities))
