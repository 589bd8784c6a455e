SELECT record_id, user_id, game_name, behavior, hours, log_date FROM records
