-- Requests, sessions and signed-in users per UTC day and page; identical values count once.
WITH v AS (
  SELECT DISTINCT value FROM request_log
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), r AS (
  SELECT value, CAST(epoch_ms(CAST(value->>'timestamp' AS BIGINT) * 1000) AS DATE) AS day,
         value->>'url' AS url,
         CASE WHEN value->>'session_id' <> 'None' THEN value->>'session_id' END AS sid,
         CASE WHEN value->>'user' <> 'AnonymousUser' THEN value->>'user' END AS uid
  FROM v
)
SELECT day, url, count(*) AS requests, count(DISTINCT sid) AS sessions, count(DISTINCT uid) AS users
FROM r GROUP BY day, url
