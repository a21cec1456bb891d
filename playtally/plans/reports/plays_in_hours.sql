SELECT * FROM listening_logs WHERE hour(played_at) < 5
