-- Each anchored district row's noise count copied, undivided, to every neighbourhood of the district.
WITH stats AS (SELECT DISTINCT * FROM district_stats),
anchors AS (SELECT gu, min(loc_idx) AS anchor FROM dongs GROUP BY gu),
anchored AS (
  SELECT s.std_day, s.noise_vibr, d.si_do, d.gu
  FROM stats s JOIN anchors a ON a.gu = s.gu JOIN dongs d ON d.loc_idx = a.anchor
)
SELECT x.std_day, 'E111' AS cate_code, m.dong_code, m.gu, m.dong, x.noise_vibr
FROM anchored x JOIN dongs m ON m.si_do = x.si_do AND m.gu = x.gu
