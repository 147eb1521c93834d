-- The share of traded value on rising days.
-- uses: daily_bars
WITH flows AS (
    SELECT *,
        coalesce(sign(c - lag(c) OVER w), 0) * v * (h + l + c) / 3 AS flow
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), levels AS (
    SELECT *,
        CASE WHEN count(*) OVER w20 = 20
            THEN sum(greatest(flow, 0)) OVER w20 / nullif(sum(abs(flow)) OVER w20, 0) END AS cmf
    FROM flows
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w20 AS (w ROWS 19 PRECEDING)
), smoothed AS (
    SELECT *,
        CASE WHEN count(cmf) OVER w15 = 15 THEN avg(cmf) OVER w15 END AS cmf_15MA
    FROM levels
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w15 AS (w ROWS 14 PRECEDING)
)
SELECT symbol, date,
    cmf, cmf_15MA, (cmf - cmf_15MA) / nullif(cmf_15MA, 0) AS cmf_15MA_diff
FROM smoothed
