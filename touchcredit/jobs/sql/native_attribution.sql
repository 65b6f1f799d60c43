SELECT conv_id, session_id, ihc FROM native_scores
