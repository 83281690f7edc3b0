-- Shared housing rows matched on district and neighbourhood code.
WITH col_rows AS (
  SELECT s.kind, s.std_day, s.src_key, s.name, s.gu, d.dong, s.dong_code, d.loc_idx
  FROM (SELECT DISTINCT * FROM facilities WHERE kind IN ('COLIVING') AND std_day = (SELECT max(std_day) FROM facilities)) s JOIN dongs d ON d.gu = s.gu AND d.dong_code = s.dong_code
)
SELECT kind, CASE kind WHEN 'BIKE' THEN 'A111' WHEN 'SUBWAY' THEN 'A112' WHEN 'BUS' THEN 'A113' WHEN 'SAFE_DELIVERY' THEN 'B111' WHEN 'FIRE_STA' THEN 'B112' WHEN 'POLICE' THEN 'B113' WHEN 'CCTV' THEN 'B114' WHEN 'DEPARTMENT_STORE' THEN 'C111' WHEN 'CAFE' THEN 'C112' WHEN 'CON_STORE' THEN 'C113' WHEN 'RETAIL' THEN 'C114' WHEN 'HOSPITAL' THEN 'D111' WHEN 'PHARMACY' THEN 'D112' WHEN 'ANIMAL_HSPT' THEN 'F111' WHEN 'CAR_SHARING' THEN 'F121' WHEN 'GOLF' THEN 'F122' WHEN 'SPORT_FACILITY' THEN 'F123' WHEN 'LEISURE' THEN 'F124' WHEN 'GYM' THEN 'F125' WHEN 'ACADEMY' THEN 'G111' WHEN 'ELEMENTARY' THEN 'G112' WHEN 'MIDDLE' THEN 'G113' WHEN 'HIGH_SCHOOL' THEN 'G114' WHEN 'KINDERGARTEN' THEN 'G121' WHEN 'CHILD_MED' THEN 'G122' WHEN 'KIDS_CAFE' THEN 'G131' WHEN 'MCDONALDS' THEN 'H111' WHEN 'STARBUCKS' THEN 'H112' WHEN 'VEGAN' THEN 'H113' WHEN 'PARK' THEN 'I111' WHEN 'COLIVING' THEN 'J111' END AS cate_code, std_day, src_key, name, gu, dong, dong_code, loc_idx FROM col_rows
