-- The rows of `anchors` without nulls, split in time. The enclosing statement defines them with their `row_no`, the
-- list `x` of their 36 features and the list `y` of their targets.
SELECT * EXCLUDE (x, row_no),
       x[1] pm1_lag6, x[2] pm10_lag6, x[3] pm25_lag6, x[4] rh_lag6, x[5] temperature_lag6, x[6] pm003_lag6,
       x[7] pm1_lag5, x[8] pm10_lag5, x[9] pm25_lag5, x[10] rh_lag5, x[11] temperature_lag5, x[12] pm003_lag5,
       x[13] pm1_lag4, x[14] pm10_lag4, x[15] pm25_lag4, x[16] rh_lag4, x[17] temperature_lag4, x[18] pm003_lag4,
       x[19] pm1_lag3, x[20] pm10_lag3, x[21] pm25_lag3, x[22] rh_lag3, x[23] temperature_lag3, x[24] pm003_lag3,
       x[25] pm1_lag2, x[26] pm10_lag2, x[27] pm25_lag2, x[28] rh_lag2, x[29] temperature_lag2, x[30] pm003_lag2,
       x[31] pm1_lag1, x[32] pm10_lag1, x[33] pm25_lag1, x[34] rh_lag1, x[35] temperature_lag1, x[36] pm003_lag1,
       CASE WHEN row_number() OVER (PARTITION BY station_id ORDER BY row_no DESC)
                 <= ceil(count(*) OVER (PARTITION BY station_id) / 5)
            THEN 'test' ELSE 'train' END AS split
FROM anchors
WHERE list_count(x) = 36 AND list_count(y) = len(y)
