-- uses: hour_of_day_profile
WITH requests AS (
    SELECT
        request_id,
        coalesce(if(isfinite(temperature), temperature, NULL), 15) AS celsius,
        coalesce(if(isfinite(precipitation), precipitation, NULL), 0) AS rain,
        try_strptime(regexp_extract(for_time, '^\d{4}-\d\d-\d\dT\d\d:\d\d'), '%Y-%m-%dT%H:%M')
            AS stated,
        CASE
            WHEN stated IS NOT NULL AND for_time LIKE '%Z' THEN stated - INTERVAL 5 HOUR
            WHEN stated IS NOT NULL THEN stated
            WHEN coalesce(for_time, '') = '' THEN received_at - INTERVAL 5 HOUR
            ELSE received_at
        END AS asked_for,
        CASE WHEN celsius < 5 THEN 0.6 WHEN celsius < 10 THEN 0.8 WHEN celsius > 30 THEN 0.85
            ELSE 1 END
        * CASE WHEN rain > 0.5 THEN 0.5 WHEN rain > 0.1 THEN 0.7 ELSE 1 END AS factor
    FROM rider_requests
    WHERE kind = 'predict' AND station_id != ''
)
SELECT
    request_id,
    date_trunc('hour', asked_for) AS local_hour,
    coalesce(lookup_rides, 0) AS base_rides,
    factor::DOUBLE AS multiplier,
    round(base_rides * factor)::BIGINT AS system_rides,
    celsius * 9 / 5 + 32 AS temp_f,
    rain / 25.4 AS precip_in
FROM requests
LEFT JOIN hour_of_day_profile
    ON day_type = if(isodow(asked_for) >= 6, 'weekend', 'weekday') AND "hour" = hour(asked_for)
