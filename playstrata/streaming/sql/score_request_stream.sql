SELECT
    request_id, is_valid, persona_id AS assigned_cluster, persona AS assigned_persona,
    marketing_action AS marketing_action_item
FROM profile_requests
JOIN checked_requests USING (request_id)
LEFT JOIN request_current ON id = request_id
LEFT JOIN catalogue USING (persona_id)
