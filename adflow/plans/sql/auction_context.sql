SELECT log_id, request_id, user_id, imp_id, banner_w, banner_h, banner_w || 'x' || banner_h AS slot_size,
       bidfloor, bcat, badv, ts_millis
FROM ({requests})
