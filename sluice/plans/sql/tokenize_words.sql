-- Words of every line split on non-word characters, with 1-based positions.
WITH w AS (
    SELECT line_id, server_time,
           list_filter(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
    FROM text_lines WHERE text IS NOT NULL
)
SELECT line_id, CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS pos, unnest(ws) AS word FROM w
