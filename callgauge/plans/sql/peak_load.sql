WITH calls AS (
    SELECT call_date, api_version, date_trunc('second', called_at) AS second_start,
           hour(called_at) * 60 + minute(called_at) AS minute_no,
           count(*) OVER (PARTITION BY api_version, date_trunc('second', called_at)) AS in_second
    FROM (SELECT DISTINCT * FROM archived_calls)
), daily AS (
    SELECT call_date, api_version, count(*) AS call_count, max(in_second) AS peak_second_calls,
           first(second_start ORDER BY in_second DESC, second_start) AS peak_second, histogram(minute_no) AS by_minute
    FROM calls
    GROUP BY ALL
), sorted AS (
    SELECT *, list_sort(list_transform(range(1440), lambda m: coalesce(by_minute[m], 0)::BIGINT)) AS counts FROM daily
)
SELECT call_date, api_version, call_count, peak_second, peak_second_calls,
       counts[1440] AS peak_minute_calls, counts[1368] AS p95_minute_calls
FROM sorted
