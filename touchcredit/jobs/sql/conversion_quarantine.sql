SELECT conv_id, user_id, conv_date, conv_time, revenue, reason, n_copies
FROM res_c WHERE reason IS NOT NULL
