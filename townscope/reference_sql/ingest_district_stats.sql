-- District statistics, duplicates once, anchored to the district name's smallest loc_idx.
WITH stats AS (SELECT DISTINCT * FROM district_stats),
anchors AS (SELECT gu, min(loc_idx) AS anchor_loc_idx FROM dongs GROUP BY gu)
SELECT s.std_day, s.si_do, s.gu, s.noise_vibr, s.area_km2, s.num_popu, a.anchor_loc_idx
FROM stats s LEFT JOIN anchors a ON a.gu = s.gu
