-- The chosen (latest successful) fetch of each page of the most recent snapshot day.
WITH parsed AS (
  SELECT page_id, portal, service, std_day, page_no, fetched_at, body,
         CASE WHEN json_valid(body) THEN json_extract(body::JSON, '$."' || service || '"') END AS svc,
         CASE WHEN json_valid(body) THEN json_extract_string(body::JSON, '$.RESULT.CODE') END AS top_code
  FROM api_pages
), flagged AS (
  SELECT *,
         coalesce(svc IS NOT NULL AND json_extract_string(svc, '$.RESULT.CODE') = 'INFO-000', false) AS has_data,
         coalesce(top_code = 'INFO-200', false) OR coalesce(json_extract_string(svc, '$.RESULT.CODE') = 'INFO-200', false) AS no_data
  FROM parsed
), chosen AS (
  SELECT *,
         CASE WHEN has_data THEN coalesce(json_array_length(json_extract(svc, '$.row')), 0) ELSE 0 END AS n_rows,
         CASE WHEN has_data THEN CAST(json_extract(svc, '$.list_total_count') AS BIGINT) END AS list_total_count
  FROM flagged WHERE has_data OR no_data
  QUALIFY row_number() OVER (PARTITION BY portal, service, std_day, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT portal, service, std_day, page_no, page_id, n_rows, list_total_count
FROM chosen WHERE std_day = (SELECT max(std_day) FROM facilities)
