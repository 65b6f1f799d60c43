SELECT session_id, cost, reason, n_copies FROM res_k WHERE reason IS NOT NULL
