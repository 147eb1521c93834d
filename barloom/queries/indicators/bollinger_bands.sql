-- Twenty-day price bands.
-- uses: daily_bars
WITH bands AS (
    SELECT *,
        CASE WHEN count(c) OVER w20 = 20 THEN avg(c) OVER w20 END AS bbm,
        CASE WHEN count(c) OVER w20 = 20
            THEN if(min(c) OVER w20 = max(c) OVER w20, 0, stddev_samp(c) OVER w20) END AS deviation,
        bbm + 2 * deviation AS bbu,
        bbm - 2 * deviation AS bbl
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w20 AS (w ROWS 19 PRECEDING)
)
SELECT symbol, date,
    bbu, bbl, bbm, (bbu - bbl) / c AS bb_spread, (c - bbm) / bbm AS bb_trend,
    CASE WHEN deviation = 0 THEN 0 WHEN c > bbu THEN 1 WHEN c < bbl THEN -1 ELSE 0 END AS bb_category
FROM bands
