-- Daily relative strength, rate of change and range oscillator.
-- uses: daily_bars
WITH moves AS (
    SELECT *,
        coalesce(c - lag(c) OVER w, 0) AS d,
        (h - l) / c AS span
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), levels AS (
    SELECT *,
        CASE WHEN count(*) OVER w14 = 14
            THEN 100 * sum(greatest(d, 0)) OVER w14 / nullif(sum(abs(d)) OVER w14, 0) END AS rsi,
        100 * (c / nullif(lag(c, 10) OVER w, 0) - 1) AS roc,
        100 * (c / nullif(lag(c, 3) OVER w, 0) - 1) AS roc3,
        100 * (c / nullif(lag(c, 5) OVER w, 0) - 1) AS roc5,
        100 * (span / nullif(lag(span, 10) OVER w, 0) - 1) AS roc_vol,
        100 * (span / nullif(lag(span, 3) OVER w, 0) - 1) AS roc_vol3,
        100 * (span / nullif(lag(span, 5) OVER w, 0) - 1) AS roc_vol5
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w14 AS (w ROWS 13 PRECEDING)
), smoothed AS (
    SELECT *,
        CASE WHEN count(rsi) OVER w15 = 15 THEN avg(rsi) OVER w15 END AS rsi_15MA,
        CASE WHEN count(roc) OVER w15 = 15 THEN avg(roc) OVER w15 END AS roc_15MA,
        CASE WHEN count(roc_vol) OVER w15 = 15 THEN avg(roc_vol) OVER w15 END AS roc_vol_15MA
    FROM levels
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w15 AS (w ROWS 14 PRECEDING)
)
SELECT symbol, date,
    rsi, rsi_15MA, (rsi - rsi_15MA) / nullif(rsi_15MA, 0) AS rsi_15MA_diff,
    roc, roc3, roc5, roc_15MA, (roc - roc_15MA) / nullif(roc_15MA, 0) AS roc_15MA_diff,
    roc_vol, roc_vol3, roc_vol5, roc_vol_15MA, (roc_vol - roc_vol_15MA) / nullif(roc_vol_15MA, 0) AS roc_vol_15MA_diff
FROM smoothed
