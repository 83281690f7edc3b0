-- Shown neighbourhoods per leaf cluster, and how many their user opened later.
WITH requests AS (
    SELECT TRY_CAST(value AS JSON) AS j FROM request_log WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), views AS (
    SELECT j->>'$.user' AS username, j->>'$.parameter.gu[0]' AS gu, j->>'$.parameter.dong[0]' AS dong,
           TRY_CAST(j->>'$.timestamp' AS DOUBLE) AS ts
    FROM requests WHERE j->>'$.url' = '/dongDetail' AND j->>'$.user' <> 'AnonymousUser'
), judged AS (
    SELECT s.leaf, EXISTS (SELECT 1 FROM views v WHERE v.username = s.username AND v.gu = s.gu AND v.dong = s.dong
                           AND v.ts > epoch(s.served_at)) AS clicked
    FROM served_recommendations s
)
SELECT leaf, any_value(title) AS title, count(*) AS served, count(*) FILTER (clicked) AS clicked,
       count(*) FILTER (clicked) / count(*) AS click_rate
FROM judged LEFT JOIN cluster_labels ON km_cluster = leaf GROUP BY leaf
