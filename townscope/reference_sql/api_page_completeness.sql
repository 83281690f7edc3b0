-- Whether the chosen pages cover every record each source announced.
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
), failed AS (
  SELECT portal, service, std_day, count(*) FILTER (WHERE NOT (has_data OR no_data)) AS failed_fetches
  FROM flagged GROUP BY portal, service, std_day
), per_day AS (
  SELECT portal, service, std_day, max(list_total_count) FILTER (WHERE has_data) AS announced,
         sum(n_rows) AS rows_found
  FROM chosen GROUP BY portal, service, std_day
), expected AS (
  SELECT f.portal, f.service, f.std_day, p.announced, coalesce(p.rows_found, 0) AS rows_found, f.failed_fetches,
         CASE WHEN p.announced IS NULL THEN NULL WHEN p.announced = 0 THEN 0 ELSE CAST(ceil(p.announced / 1000) AS BIGINT) END AS expected_pages
  FROM failed f LEFT JOIN per_day p USING (portal, service, std_day)
), present AS (
  SELECT e.portal, e.service, e.std_day, count(DISTINCT c.page_no) AS present_pages
  FROM expected e JOIN chosen c ON c.portal = e.portal AND c.service = e.service AND c.std_day = e.std_day
  WHERE c.has_data AND c.page_no BETWEEN 1 AND e.expected_pages
  GROUP BY e.portal, e.service, e.std_day
)
SELECT e.portal, e.service, e.std_day, e.announced, e.expected_pages, coalesce(p.present_pages, 0) AS present_pages,
       e.rows_found, e.failed_fetches,
       coalesce(e.announced IS NOT NULL AND coalesce(p.present_pages, 0) = e.expected_pages AND e.rows_found = e.announced, false) AS complete
FROM expected e LEFT JOIN present p USING (portal, service, std_day)
