-- The exact decimal mean to four places for each row of `totals`, which the enclosing statement defines with a
-- decimal sum `total` of `counted` values.
SELECT * EXCLUDE (total, counted),
       sign(total) * ((CAST(abs(total) * 1000000000000 AS HUGEINT) // (counted * 50000000) + 1) // 2) / 1e4 AS mean
FROM (SELECT * REPLACE (nullif(counted, 0) AS counted) FROM totals)
