-- Null count of each facility column per snapshot day and kind.
SELECT std_day, kind, 'src_key' AS "column", count(*) AS rows, count(*) FILTER (WHERE src_key IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'kind' AS "column", count(*) AS rows, count(*) FILTER (WHERE kind IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'std_day' AS "column", count(*) AS rows, count(*) FILTER (WHERE std_day IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'loaded_at' AS "column", count(*) AS rows, count(*) FILTER (WHERE loaded_at IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'name' AS "column", count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'sub_type' AS "column", count(*) AS rows, count(*) FILTER (WHERE sub_type IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'add_old' AS "column", count(*) AS rows, count(*) FILTER (WHERE add_old IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'add_str' AS "column", count(*) AS rows, count(*) FILTER (WHERE add_str IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'status' AS "column", count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'gu' AS "column", count(*) AS rows, count(*) FILTER (WHERE gu IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'dong' AS "column", count(*) AS rows, count(*) FILTER (WHERE dong IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'dong_code' AS "column", count(*) AS rows, count(*) FILTER (WHERE dong_code IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'lat' AS "column", count(*) AS rows, count(*) FILTER (WHERE lat IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'lon' AS "column", count(*) AS rows, count(*) FILTER (WHERE lon IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
UNION ALL
SELECT std_day, kind, 'hours' AS "column", count(*) AS rows, count(*) FILTER (WHERE hours IS NULL) AS nulls
FROM facilities GROUP BY std_day, kind
