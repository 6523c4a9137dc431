FROM user_history ANTI JOIN erasure_requests USING (user_id)
