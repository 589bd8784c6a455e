SELECT request_id, is_valid, errors, request_measures.* EXCLUDE (id)
FROM checked_requests LEFT JOIN request_measures ON id = request_id
