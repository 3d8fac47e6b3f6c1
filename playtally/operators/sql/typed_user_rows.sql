-- Reads the raw rows `user_rows`, which the enclosing statement defines.
SELECT * REPLACE (
    try_cast(regexp_extract(user_id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS user_id,
    lower(trim(nullif(user_name, ''), ' ')) AS user_name,
    try_cast(regexp_extract(user_age, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS user_age,
    lower(trim(nullif(user_country, ''), ' ')) AS user_country,
    try_cast(regexp_extract(created_at, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]|$)', 1) AS DATE) AS created_at)
FROM user_rows
