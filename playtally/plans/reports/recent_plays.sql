SELECT * FROM listening_logs WHERE DATE '2025-04-01' - played_at::DATE < 7
