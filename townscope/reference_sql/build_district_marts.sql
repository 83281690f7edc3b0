SELECT DISTINCT s.std_day, d.si_do_code, d.si_do, d.gu_code, d.gu, s.num_popu, s.area_km2
FROM district_stats s
JOIN (SELECT gu, min(loc_idx) AS anchor FROM dongs GROUP BY gu) a ON a.gu = s.gu
JOIN dongs d ON d.loc_idx = a.anchor
WHERE date_trunc('month', s.std_day) = date_trunc('month', (SELECT max(std_day) FROM facilities))
