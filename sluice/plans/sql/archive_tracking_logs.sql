-- Normalized tracking logs with their Shanghai arrival year, month, day and hour.
WITH logs AS (
    SELECT value AS v, arrival_time FROM tracking_topic
    WHERE (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT'
),
n AS (
    SELECT json_extract_string(v, '$.uuid') AS uuid,
       CASE WHEN regexp_full_match(json_extract_string(v, '$.server_time'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(v, '$.server_time') AS BIGINT) END AS server_time,
       json_extract_string(v, '$.properties.header."distinct_id"') AS token,
       json_extract_string(v, '$.properties.header."token"') AS user_name,
       coalesce(json_extract_string(v, '$.properties.header."platform"'), json_extract_string(v, '$.properties.header."channel"')) AS platform,
       json_extract_string(v, '$.properties.header."visitor_id"') AS visitor_id,
       json_extract_string(v, '$.properties.header."$browser_version"') AS browser_version,
       json_extract_string(v, '$.properties.header."$referring_domain"') AS referring_domain,
       json_extract_string(v, '$.properties.header."$os"') AS os,
       json_extract_string(v, '$.properties.header."$os_version"') AS os_version,
       json_extract_string(v, '$.properties.header."$screen_width"') AS screen_width,
       json_extract_string(v, '$.properties.header."$initial_referring_domain"') AS initial_referring_domain,
       json_extract_string(v, '$.properties.header."$screen_height"') AS screen_height,
       json_extract_string(v, '$.properties.header."$browser"') AS browser,
       json_extract_string(v, '$.properties.header."$referrer"') AS referrer,
       json_extract_string(v, '$.properties.header."$device"') AS device,
       json_extract_string(v, '$.properties.header."$current_url"') AS current_url,
       json_extract_string(v, '$.properties.header."$lib_version"') AS lib_version,
       json_extract_string(v, '$.properties.header."$initial_referrer"') AS initial_referrer,
       json_extract_string(v, '$.properties.header."$model"') AS model,
       json_extract_string(v, '$.properties.header."$radio"') AS radio,
       json_extract_string(v, '$.properties.header."$manufacturer"') AS manufacturer,
       json_extract_string(v, '$.properties.header."$carrier"') AS carrier,
       json_extract_string(v, '$.properties.header."$wifi"') AS wifi,
       json_extract_string(v, '$.properties.header."$app_build_number"') AS app_build_number,
       coalesce(json_extract_string(v, '$.properties.header."app_version"'), json_extract_string(v, '$.properties.header."$app_version"')) AS app_version,
           timezone('Asia/Shanghai', arrival_time) AS local_arrival
    FROM logs
)
SELECT uuid, server_time, token, user_name, platform, visitor_id, app_version,
       strftime(local_arrival, '%Y') AS year, strftime(local_arrival, '%m') AS month,
       strftime(local_arrival, '%d') AS day, strftime(local_arrival, '%H') AS hour
FROM n
