-- Volume so far, projected to a whole day.
-- uses: partial_day_bar, daily_bars
WITH days AS (
    SELECT symbol, date, row_number() OVER w AS k, lag(v) OVER w AS p
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT b.symbol, cutoff, v,
    if(k > 2, v / (hour(cutoff) - 9) * 7, NULL) AS adjusted_volume,
    if(k > 2, (v / (hour(cutoff) - 9) - p / 7) / nullif(p / 7, 0), NULL) AS v_diff_pct
FROM partial_day_bar b JOIN days d ON d.symbol = b.symbol AND d.date = b.cutoff::DATE
