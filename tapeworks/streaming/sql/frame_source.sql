SELECT seq, session_id, received_at, frame FROM feed_frames
