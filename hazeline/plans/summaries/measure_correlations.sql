-- The correlation of every two measures of each station.
SELECT a.station_id, a.measure AS measure_a, b.measure AS measure_b, count(a.value * b.value) AS pair_rows,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM ${reading_values} a JOIN ${reading_values} b ON a.id = b.id AND a.measure_no < b.measure_no
GROUP BY ALL
