WITH newest AS (
    SELECT object_key, modified_at,
           CASE WHEN NOT ok THEN 'rejected' WHEN known THEN 'skipped' ELSE 'loaded' END AS outcome
    FROM ${screened_files} SEMI JOIN ${latest_file} USING (object_key)
), play_rows AS (
    SELECT * FROM ${csv_play_rows} JOIN newest USING (object_key) WHERE outcome = 'loaded'
)
SELECT *, (SELECT count(*) FROM ${clean_play_rows}) AS plays_loaded FROM newest
