SELECT *, least(hour_sessions, floor(hour_sessions / day_sessions * per_day) + 1)::BIGINT AS quota
FROM (
    SELECT sample_size, day, hour, hour_sessions,
        sum(hour_sessions) OVER (PARTITION BY sample_size, day)::BIGINT AS day_sessions,
        sample_size // count(DISTINCT day) OVER () AS per_day
    FROM (SELECT *, unnest([100, 5000]) AS sample_size FROM cohort_hour)
)
