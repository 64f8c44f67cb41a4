-- Each send or receipt routed once to its kind's target topic.
SELECT message_id,
       CASE topic WHEN 'note_send' THEN 'sms_send_ods' WHEN 'note_receipt' THEN 'sms_receipt_ods'
       END AS target_topic,
       value
FROM note_topic WHERE topic IN ('note_send', 'note_receipt')
