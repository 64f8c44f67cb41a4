-- Every message with its arrival time and the Shanghai day of it.
SELECT message_id, timezone('UTC', arrival_time) AS arrival_time,
       strftime(timezone('Asia/Shanghai', arrival_time), '%Y-%m-%d') AS arrival_day
FROM note_topic
