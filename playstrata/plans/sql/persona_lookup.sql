SELECT
    user_id, raw_cluster, persona_id AS assigned_cluster, persona AS assigned_persona,
    marketing_action AS marketing_action_item
FROM labelled
