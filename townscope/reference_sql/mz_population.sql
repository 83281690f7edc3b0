-- Residents aged 20-39 per matched neighbourhood and month.
WITH stats AS (SELECT DISTINCT * FROM dong_stats),
matched AS (
  SELECT s.std_day, d.dong_code, d.gu, d.dong, s.age_20_24, s.age_25_29, s.age_30_34, s.age_35_39, s.num_popu
  FROM stats s JOIN dongs d ON d.gu = s.gu AND d.dong = s.dong
), summed AS (
  SELECT std_day, dong_code, min(gu) AS gu, min(dong) AS dong, sum(age_20_24) AS age_20_24,
         sum(age_25_29) AS age_25_29, sum(age_30_34) AS age_30_34, sum(age_35_39) AS age_35_39,
         sum(num_popu) AS num_popu
  FROM matched GROUP BY std_day, dong_code
)
SELECT std_day, dong_code, gu, dong, age_20_24, age_25_29, age_30_34, age_35_39,
       age_20_24 + age_25_29 + age_30_34 + age_35_39 AS mz_pop, num_popu,
       CASE WHEN num_popu = 0 THEN NULL ELSE (age_20_24 + age_25_29 + age_30_34 + age_35_39) / num_popu END AS mz_share
FROM summed
