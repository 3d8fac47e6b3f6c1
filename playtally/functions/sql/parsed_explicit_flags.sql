SELECT explicit,
       CASE WHEN lower(trim(explicit, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(explicit, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS parsed
FROM raw_songs
