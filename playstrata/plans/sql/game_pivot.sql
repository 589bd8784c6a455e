SELECT
    id AS user_id,
    xs[7] AS game_00, xs[8] AS game_01, xs[9] AS game_02, xs[10] AS game_03,
    xs[11] AS game_04, xs[12] AS game_05, xs[13] AS game_06, xs[14] AS game_07,
    xs[15] AS game_08, xs[16] AS game_09, xs[17] AS game_10, xs[18] AS game_11,
    xs[19] AS game_12, xs[20] AS game_13, xs[21] AS game_14, xs[22] AS game_15,
    xs[23] AS game_16, xs[24] AS game_17, xs[25] AS game_18, xs[26] AS game_19
FROM player_current
WHERE id IN (SELECT user_id FROM plays JOIN current_titles USING (game_name))
