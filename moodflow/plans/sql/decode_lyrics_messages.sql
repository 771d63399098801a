SELECT msg_id, sent_at, event_at, genre, country, title, lyrics FROM lyr
