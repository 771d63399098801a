SELECT msg_id, title, status, CASE WHEN status = 'found' THEN used_track_id END AS track_id FROM looked
