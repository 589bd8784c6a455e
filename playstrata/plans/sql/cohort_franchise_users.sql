SELECT franchise_users, other_title_users FROM ({cohort_franchise_share})
