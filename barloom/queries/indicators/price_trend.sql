-- Multi-day returns, moving averages and the 30-day channel.
-- uses: daily_bars
WITH rolled AS (
    SELECT *,
        c / lag(c, 3) OVER w - 1 AS price_3Ddiff,
        c / lag(c, 5) OVER w - 1 AS price_5Ddiff,
        c / lag(c, 10) OVER w - 1 AS price_10Ddiff,
        c / lag(c, 20) OVER w - 1 AS price_20Ddiff,
        CASE WHEN count(c) OVER w10 = 10 THEN avg(c) OVER w10 END AS close_10DMA,
        CASE WHEN count(c) OVER w20 = 20 THEN avg(c) OVER w20 END AS close_20DMA,
        CASE WHEN count(h) OVER w30 = 30 THEN max(h) OVER w30 END AS max_30,
        CASE WHEN count(l) OVER w30 = 30 THEN min(l) OVER w30 END AS min_30
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w10 AS (w ROWS 9 PRECEDING),
        w20 AS (w ROWS 19 PRECEDING),
        w30 AS (w ROWS 29 PRECEDING)
)
SELECT symbol, date,
    price_3Ddiff, price_5Ddiff, price_10Ddiff, price_20Ddiff,
    (price_3Ddiff - price_20Ddiff) / nullif(price_20Ddiff, 0) AS price_3D20D_diff,
    close_20DMA, (c - close_20DMA) / nullif(close_20DMA, 0) AS close_20DMA_diff,
    close_10DMA, (c - close_10DMA) / nullif(close_10DMA, 0) AS close_10DMA_diff,
    max_30, min_30, (h - max_30) / nullif(max_30, 0) AS max_30_diff, (l - min_30) / nullif(min_30, 0) AS min_30_diff
FROM rolled
