-- Half-hour and hourly bars from one-minute bars.
-- uses: session_minutes
SELECT symbol, width_minutes, time_bucket(width_minutes * INTERVAL 1 MINUTE, ts) AS ts,
    arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, sum(v) AS v, count(*) AS bar_count
FROM (SELECT *, unnest([30, 60]) AS width_minutes FROM session_minutes)
GROUP BY ALL
