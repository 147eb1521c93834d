-- Moving-average convergence and divergence, by folding each day's whole history.
-- uses: daily_bars
WITH line AS (
    SELECT *,
        list_reduce(list(c) OVER w, lambda mean, x: mean + 2 / 13 * (x - mean))
            - list_reduce(list(c) OVER w, lambda mean, x: mean + 2 / 27 * (x - mean)) AS macd_line
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), signal AS (
    SELECT *,
        list_reduce(list(macd_line) OVER w, lambda mean, x: mean + 2 / 10 * (x - mean)) AS signal_line
    FROM line
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), histogram AS (
    SELECT *,
        macd_line - signal_line AS macd
    FROM signal
), smoothed AS (
    SELECT *,
        CASE WHEN count(macd) OVER w15 = 15 THEN avg(macd) OVER w15 END AS macd_15MA
    FROM histogram
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w15 AS (w ROWS 14 PRECEDING)
)
SELECT symbol, date,
    macd_line, signal_line, macd, macd_15MA, (macd - macd_15MA) / nullif(macd_15MA, 0) AS macd_15MA_diff
FROM smoothed
