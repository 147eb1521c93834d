-- The day so far at each full hour.
-- uses: session_bars, daily_bars
WITH so_far AS (
    SELECT symbol, date, date + full_hour * INTERVAL 1 HOUR AS cutoff,
        arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, sum(v) AS v
    FROM (SELECT *, unnest(range(hour + 1, 16)) AS full_hour FROM session_bars)
    GROUP BY symbol, date, full_hour
)
SELECT s.* EXCLUDE (date), d.c AS prev_close, round_even((s.c / d.c - 1) * 1e4, 0) / 1e4 AS close_diff
FROM so_far s ASOF LEFT JOIN daily_bars d ON d.symbol = s.symbol AND d.date < s.date
