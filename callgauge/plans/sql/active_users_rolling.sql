WITH visits AS (
    SELECT DISTINCT user_id, call_date AS day, min(call_date) OVER (PARTITION BY user_id) AS first_day
    FROM archived_calls
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS call_date FROM visits
)
SELECT call_date, count(user_id) FILTER (day = call_date) AS daily_users, count(DISTINCT user_id) AS weekly_users,
       count(user_id) FILTER (first_day = call_date) AS new_users
FROM calendar LEFT JOIN visits ON day BETWEEN call_date - 6 AND call_date
GROUP BY call_date
