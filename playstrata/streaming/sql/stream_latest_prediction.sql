SELECT
    user_id, request_id, persona_id AS assigned_cluster, persona AS assigned_persona,
    marketing_action AS marketing_action_item
FROM checked_requests
JOIN request_current ON id = request_id
LEFT JOIN catalogue USING (persona_id)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY coalesce(sent_at, received_at) DESC, request_id DESC
) = 1
