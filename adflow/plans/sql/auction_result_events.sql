SELECT d.request_id, d.user_id, r.imp_id, d.ts_millis, d.outcome, d.winner_campaign_id, d.winner_price, d.candidates_initial,
       d.candidates_after_blocking, d.candidates_after_freq_compsep, d.candidates_after_floor
FROM ({auction_decisions}) d JOIN ({requests}) r USING (log_id)
