WITH kept AS (
    SELECT *, [first_name, last_name, email, signup_date, city] AS details
    FROM user_rows WHERE user_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, uploaded_at
        ORDER BY first_name DESC, last_name DESC, email DESC, signup_date DESC, city DESC)
),
changes AS (
    SELECT * FROM kept
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY user_id ORDER BY uploaded_at)
)
SELECT user_id, (row_number() OVER w)::INTEGER AS version_number, first_name, last_name, email,
       signup_date, city, uploaded_at AS valid_from, lead(uploaded_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY user_id ORDER BY uploaded_at)
