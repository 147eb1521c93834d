-- Each symbol's change so far against the index's returns.
-- uses: partial_day_bar, daily_bars
WITH closes AS (
    SELECT symbol, date, lag(c, 1) OVER w AS c1, lag(c, 3) OVER w AS c3, lag(c, 5) OVER w AS c5
    FROM daily_bars
    WHERE symbol = 'ZIDX'
    WINDOW w AS (ORDER BY date)
), market AS (
    SELECT cutoff, c / c1 - 1 AS index_1D, c / c3 - 1 AS index_3D, c / c5 - 1 AS index_5D
    FROM partial_day_bar b JOIN closes d ON d.symbol = b.symbol AND d.date = b.cutoff::DATE
)
SELECT symbol, cutoff, close_diff, index_1D, index_3D, index_5D,
    (close_diff / 100 - index_1D) / nullif(index_1D, 0) AS index_diff,
    (close_diff / 100 - index_3D) / nullif(index_3D, 0) AS index_diff3,
    (close_diff / 100 - index_5D) / nullif(index_5D, 0) AS index_diff5
FROM partial_day_bar LEFT JOIN market USING (cutoff)
