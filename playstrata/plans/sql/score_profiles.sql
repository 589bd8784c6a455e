SELECT
    id AS profile_id, persona_id AS assigned_cluster, persona AS assigned_persona,
    marketing_action AS marketing_action_item
FROM profile_current LEFT JOIN catalogue USING (persona_id)
