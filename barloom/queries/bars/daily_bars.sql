-- Session bars per date.
-- uses: session_bars
SELECT symbol, date, arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, sum(v) AS v,
    count(*) AS bar_count
FROM session_bars
GROUP BY symbol, date
