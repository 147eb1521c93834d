-- Hourly relative strength and rate of change.
-- uses: hourly_bars
WITH moves AS (
    SELECT *,
        coalesce(c - lag(c) OVER w, 0) AS d
    FROM hourly_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), levels AS (
    SELECT *,
        CASE WHEN count(*) OVER w16 = 16
            THEN 100 * sum(greatest(d, 0)) OVER w16 / nullif(sum(abs(d)) OVER w16, 0) END AS rsiH,
        100 * (c / nullif(lag(c, 8) OVER w, 0) - 1) AS roc8H
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY ts),
        w16 AS (w ROWS 15 PRECEDING)
), smoothed AS (
    SELECT *,
        CASE WHEN count(rsiH) OVER w15 = 15 THEN avg(rsiH) OVER w15 END AS rsiH_15MA,
        CASE WHEN count(roc8H) OVER w15 = 15 THEN avg(roc8H) OVER w15 END AS roc8H_15MA
    FROM levels
    WINDOW w AS (PARTITION BY symbol ORDER BY ts),
        w15 AS (w ROWS 14 PRECEDING)
)
SELECT symbol, ts,
    rsiH, rsiH_15MA, (rsiH - rsiH_15MA) / nullif(rsiH_15MA, 0) AS rsiH_15MA_diff,
    roc8H, roc8H_15MA, (roc8H - roc8H_15MA) / nullif(roc8H_15MA, 0) AS roc8H_15MA_diff
FROM smoothed
