SELECT request_id, 'current' AS model_name, is_valid, persona_id AS assigned_cluster
FROM checked_requests LEFT JOIN request_current ON id = request_id
