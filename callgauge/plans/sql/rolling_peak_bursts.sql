WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, window_start) AS fixed,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(called_at)
                          RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW) AS rolling
    FROM archived_calls
)
SELECT user_id, call_date, max(rolling) AS rolling_peak, first(called_at ORDER BY rolling DESC, called_at) AS peak_at,
       max(fixed) AS fixed_peak, max(fixed) <= 5 AS missed
FROM counted
GROUP BY user_id, call_date
HAVING max(rolling) > 5
