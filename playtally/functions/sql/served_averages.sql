-- Half-even rounding in whole hundredths, free of floating-point error.
WITH divided AS (
    SELECT *, total_listening_time_ms * 100 // unique_listeners AS whole,
              total_listening_time_ms * 100 % unique_listeners * 2 AS twice_rest
    FROM ${daily_genre_metrics}
)
SELECT day, track_genre, avg_listening_time_ms,
       (whole + (twice_rest + whole % 2 > unique_listeners)::INT) / 100 AS stored, stored::VARCHAR AS exported
FROM divided
