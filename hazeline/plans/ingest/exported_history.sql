-- The archived CSV exports as wide readings.
WITH files AS (
    SELECT station_id, [
        [trim(field, '"') FOR field IN regexp_extract_all(',' || rtrim(line, chr(13)), ',("(?:[^"]|"")*"|[^,]*)', 1)]
        FOR line IN string_split(ltrim(content, chr(65279)), chr(10))
    ] AS lines
    FROM history_files
),
cells AS (
    SELECT station_id, fields[list_position(header, 'parameter')] AS parameter_name,
           fields[list_position(header, 'value')] AS number,
           regexp_extract(
               fields[list_position(header, 'datetimeUtc')],
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?\z',
               ['clock', 'sign', 'hours', 'minutes']
           ) AS stamp
    FROM (SELECT station_id, lines[1] AS header, unnest(lines[2:]) AS fields FROM files)
),
typed AS (
    SELECT station_id, measure, TRY_CAST(number AS DOUBLE) AS value,
           TRY_CAST(stamp.clock AS TIMESTAMP) - to_minutes(coalesce(
               TRY_CAST(stamp.sign || stamp.hours AS BIGINT) * 60 + TRY_CAST(stamp.sign || stamp.minutes AS BIGINT), 0
           )) AS measured_at
    FROM cells JOIN ${feed_names} feed USING (parameter_name)
    WHERE regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT station_id, measured_at,
       avg(value) FILTER (measure = 'pm1') AS pm1, avg(value) FILTER (measure = 'pm10') AS pm10,
       avg(value) FILTER (measure = 'pm25') AS pm25, avg(value) FILTER (measure = 'rh') AS rh,
       avg(value) FILTER (measure = 'temperature') AS temperature, avg(value) FILTER (measure = 'pm003') AS pm003
FROM typed
WHERE measured_at IS NOT NULL AND isfinite(value)
GROUP BY station_id, measured_at
