-- Messages of the listed topics, unchanged.
SELECT message_id, topic, topic_partition, topic_offset,
       timezone('UTC', arrival_time) AS arrival_time, value
FROM note_topic WHERE topic IN ('note_send', 'note_receipt')
