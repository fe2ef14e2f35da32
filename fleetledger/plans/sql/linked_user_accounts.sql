WITH RECURSIVE holders AS (
    SELECT DISTINCT user_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM user_rows WHERE user_id IS NOT NULL
),
links AS (
    SELECT a.user_id AS here, b.user_id AS there FROM holders a JOIN holders b USING (address)
),
reach(user_id, other) AS (
    SELECT user_id, user_id FROM holders
    UNION
    SELECT user_id, there FROM reach JOIN links ON here = other
),
members AS (SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1),
totals AS (
    SELECT group_id, count(*) AS n, sum(amount)::DOUBLE AS group_spent
    FROM members JOIN rentals USING (user_id) GROUP BY 1
)
SELECT user_id, group_id, group_size, coalesce(n, 0) AS group_rentals, group_spent
FROM members LEFT JOIN totals USING (group_id)
