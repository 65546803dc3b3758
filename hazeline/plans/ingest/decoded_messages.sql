-- Every message with its status and, if it is valid, its time in UTC and its finite measures.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM raw_messages
),
stamps AS (
    SELECT *, regexp_extract(
        doc ->> 'measured_at',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?\z',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS stamp
    FROM objects
),
timed AS (
    SELECT *, TRY_CAST(stamp.clock AS TIMESTAMP) - to_minutes(coalesce(
        TRY_CAST(stamp.sign || stamp.hours AS BIGINT) * 60 + TRY_CAST(stamp.sign || stamp.minutes AS BIGINT), 0
    )) AS measured_at
    FROM stamps
),
measured AS (
    SELECT *, [
        CASE WHEN measured_at IS NOT NULL AND json_type(doc -> name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(doc ->> name AS DOUBLE) END
        FOR name IN ['pm1', 'pm10', 'pm25', 'rh', 'temperature', 'pm003']
    ] AS numbers
    FROM timed
)
SELECT message_id, station_id,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN measured_at IS NULL THEN 'bad_time' ELSE 'valid' END AS status,
       measured_at, numbers[1] AS pm1, numbers[2] AS pm10, numbers[3] AS pm25, numbers[4] AS rh,
       numbers[5] AS temperature, numbers[6] AS pm003
FROM measured
