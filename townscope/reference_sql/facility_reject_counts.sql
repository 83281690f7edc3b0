-- Raw facility rows per snapshot day and kind, by cleaning fault.
WITH faults AS (
  SELECT std_day, kind, count(*) AS rows,
    count(*) FILTER (WHERE add_old IS NULL OR add_old = '') AS blank_old,
    count(*) FILTER (WHERE add_str IS NULL OR add_str = '') AS blank_str,
    count(*) FILTER (WHERE coalesce(contains(add_old, '?'), false) OR coalesce(contains(add_str, '?'), false)) AS garbled,
    count(*) FILTER (WHERE kind IN ('SUBWAY', 'FIRE_STA', 'CCTV', 'HOSPITAL', 'SPORT_FACILITY', 'ELEMENTARY', 'MIDDLE', 'HIGH_SCHOOL')
                       AND (lat IS NULL OR isnan(lat) OR lat = 0 OR lon IS NULL OR isnan(lon) OR lon = 0)) AS bad_coords,
    count(*) FILTER (WHERE kind = 'RETAIL' AND (status IS NULL OR status <> '영업/정상')) AS inactive,
    count(*) FILTER (WHERE loaded_at > CAST(std_day AS TIMESTAMP) + INTERVAL 30 DAY) AS late
  FROM facilities GROUP BY std_day, kind
), distinct_rows AS (
  SELECT std_day, kind, count(*) AS n FROM (SELECT DISTINCT * FROM facilities) GROUP BY std_day, kind
)
SELECT f.std_day, f.kind, f.rows, f.rows - d.n AS duplicate_rows, f.blank_old, f.blank_str, f.garbled,
       f.bad_coords, f.inactive, f.late
FROM faults f JOIN distinct_rows d USING (std_day, kind)
