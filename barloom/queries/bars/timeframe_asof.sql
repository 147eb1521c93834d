-- The last bar, the hour so far and the day so far at each cutoff with 100 bars of history.
-- uses: session_bars, trading_calendar
WITH histories AS (
    SELECT symbol, cutoff, count(*) AS history_bars, max(ts) AS bar_ts, arg_max(c, t) AS alert_price
    FROM trading_calendar k JOIN session_bars b ON b.ts < k.cutoff AND b.date >= k.date - 112
    GROUP BY symbol, cutoff
    HAVING count(*) >= 100
)
SELECT x.*,
    arg_min(o, t) FILTER (hour = hour(bar_ts)) AS hour_o, max(h) FILTER (hour = hour(bar_ts)) AS hour_h,
    min(l) FILTER (hour = hour(bar_ts)) AS hour_l, sum(v) FILTER (hour = hour(bar_ts)) AS hour_v,
    arg_min(o, t) AS day_o, max(h) AS day_h, min(l) AS day_l, sum(v) AS day_v
FROM histories x JOIN session_bars b ON b.symbol = x.symbol AND b.date = x.bar_ts::DATE AND b.ts <= x.bar_ts
GROUP BY ALL
