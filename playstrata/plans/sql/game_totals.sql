SELECT game_name, total_hours FROM title_ranks
