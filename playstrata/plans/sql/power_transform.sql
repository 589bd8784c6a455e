SELECT
    user_id,
    zs[1] AS z_00, zs[2] AS z_01, zs[3] AS z_02, zs[4] AS z_03, zs[5] AS z_04,
    zs[6] AS z_05, zs[7] AS z_06, zs[8] AS z_07, zs[9] AS z_08, zs[10] AS z_09,
    zs[11] AS z_10, zs[12] AS z_11, zs[13] AS z_12, zs[14] AS z_13, zs[15] AS z_14,
    zs[16] AS z_15, zs[17] AS z_16, zs[18] AS z_17, zs[19] AS z_18, zs[20] AS z_19,
    zs[21] AS z_20, zs[22] AS z_21, zs[23] AS z_22, zs[24] AS z_23, zs[25] AS z_24,
    zs[26] AS z_25
FROM labelled
