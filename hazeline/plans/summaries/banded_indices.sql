-- The banded index of each row of `concentrations`, which the enclosing statement defines with `fine` and `coarse`.
WITH bands AS ${index_bands},
indexed AS (
    SELECT concentrations.*,
           CAST(round_even((f.top - f.bottom) / (f.pm25_high - f.pm25_low) * (fine - f.pm25_low) + f.bottom, 0)
                AS INTEGER) AS pm25_index,
           CAST(round_even((c.top - c.bottom) / (c.pm10_high - c.pm10_low) * (coarse - c.pm10_low) + c.bottom, 0)
                AS INTEGER) AS pm10_index,
           greatest(pm25_index, pm10_index) AS aqi
    FROM concentrations
    LEFT JOIN bands f ON fine BETWEEN f.pm25_low AND f.pm25_high
    LEFT JOIN bands c ON coarse BETWEEN c.pm10_low AND c.pm10_high
)
SELECT indexed.* EXCLUDE (fine, coarse), category AS aqi_category,
       fine IS NOT NULL AND pm25_index IS NULL OR coarse IS NOT NULL AND pm10_index IS NULL AS aqi_partial
FROM indexed LEFT JOIN bands ON aqi BETWEEN bottom AND top
