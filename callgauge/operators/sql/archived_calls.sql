-- The call archive with each call's day, window and route.
WITH in_utc AS (SELECT * REPLACE (make_timestamp(epoch_us(called_at)) AS called_at) FROM call_history)
SELECT *, called_at::DATE AS call_date, time_bucket(INTERVAL 30 SECOND, called_at) AS window_start,
       array_to_string(list_transform(string_split(split_part(api_path, '?', 1), '/'),
           lambda segment: if(regexp_full_match(segment, '[0-9]+'), '{id}', segment)), '/') AS route
FROM in_utc
