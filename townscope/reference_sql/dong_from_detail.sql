-- Neighbourhood named in each distinct academy address detail.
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
), listed AS (
  SELECT portal, service, std_day, page_no, json_extract(svc, '$.row')::JSON[] AS rows FROM chosen WHERE has_data
), flat AS (
  SELECT portal, service, std_day, page_no, pos AS row_pos,
         json_transform(rows[pos], '"MAP(VARCHAR, VARCHAR)"') AS fields
  FROM (SELECT *, unnest(generate_series(1, len(rows))) AS pos FROM listed)
), details AS (
  SELECT DISTINCT fields['FA_RDNDA'] AS detail FROM flat WHERE service = 'neisAcademyInfo' AND fields['FA_RDNDA'] IS NOT NULL
), parts AS (
  SELECT detail, string_split(split_part(split_part(string_split(detail, '(')[-1], ')', 1), '/', 1), ' ')[-1] AS last FROM details
)
SELECT detail, CASE WHEN ends_with(last, '동') OR ends_with(last, '가') THEN last END AS dong FROM parts
