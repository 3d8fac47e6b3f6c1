SELECT track_id, next_track_id, count(*) AS transitions, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS probability
FROM ${plays_with_next}
WHERE track_id != next_track_id AND gap_micros <= 1800000000
GROUP BY track_id, next_track_id
