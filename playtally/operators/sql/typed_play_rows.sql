-- Reads the raw rows `play_rows`, which the enclosing statement defines.
WITH shaped AS (
    SELECT *, regexp_extract(listen_time,
        '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?)'
            || '(?:Z|([+-])([0-9]{2}):([0-5][0-9]))?)? *$',
        ['date', 'time', 'sign', 'hours', 'minutes']) AS t
    FROM play_rows
)
SELECT source_file, user_id AS raw_user_id, track_id AS raw_track_id, listen_time AS raw_listen_time,
       try_cast(regexp_extract(user_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS user_id,
       lower(trim(nullif(track_id, ''), ' ')) AS track_id,
       try_cast(t.date || ' ' || coalesce(nullif(left(t.time, 15), ''), '00:00:00') AS TIMESTAMP)
           - to_minutes(coalesce(try_cast(t.sign || t.hours AS INT) * 60 + try_cast(t.sign || t.minutes AS INT), 0))
           AS listen_time
FROM shaped
