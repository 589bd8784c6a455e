SELECT persona_id, persona, users, 100 * users / franchise_users AS pct, franchise_users, pct_of_users
FROM (SELECT persona_id, persona, count(*) AS users FROM fans GROUP BY ALL), ({franchise_reach})
