SELECT msg_id, topic_partition, msg_offset, sent_at, event_at, genre, country, title FROM rel
