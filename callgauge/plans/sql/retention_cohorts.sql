WITH visits AS (
    SELECT DISTINCT user_id, min(call_date) OVER (PARTITION BY user_id) AS cohort_date,
           call_date - cohort_date AS days_since
    FROM archived_calls
), cohorts AS (
    SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(0, (SELECT max(call_date) FROM archived_calls) - cohort_date)) AS days_since
    FROM cohorts
)
SELECT cohort_date, days_since::INT AS days_since, cohort_size, count(user_id) AS active_users,
       count(user_id) / cohort_size AS retention
FROM grid LEFT JOIN visits USING (cohort_date, days_since)
GROUP BY 1, 2, 3
