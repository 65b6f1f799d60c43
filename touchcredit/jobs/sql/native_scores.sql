SELECT conv_id AS conversion_id, session_id, initializer, holder, closer, ihc FROM native_scores
