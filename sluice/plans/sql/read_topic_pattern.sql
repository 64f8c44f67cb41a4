-- Messages of every topic whose whole name matches note_.*.
SELECT message_id, topic, topic_partition, topic_offset,
       timezone('UTC', arrival_time) AS arrival_time, value
FROM note_topic WHERE regexp_full_match(topic, 'note_.*')
