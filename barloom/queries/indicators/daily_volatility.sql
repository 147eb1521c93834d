-- Daily returns, ranges and their volatility.
-- uses: daily_bars
WITH moves AS (
    SELECT *,
        c / lag(c) OVER w - 1 AS r,
        (h - l) / c AS span
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), rolled AS (
    SELECT *,
        CASE WHEN count(span) OVER w5 = 5 THEN avg(span) OVER w5 END AS price_range_5DMA,
        CASE WHEN count(abs(r)) OVER w5 = 5 THEN avg(abs(r)) OVER w5 END AS return_vol_5D,
        CASE WHEN count(abs(r)) OVER w10 = 10 THEN avg(abs(r)) OVER w10 END AS return_vol_10D,
        CASE WHEN count(abs(r)) OVER w20 = 20
            THEN if(min(abs(r)) OVER w20 = max(abs(r)) OVER w20, 0, stddev_samp(abs(r)) OVER w20)
        END AS ret_vol_stddev20D,
        CASE WHEN count(span) OVER w20 = 20
            THEN if(min(span) OVER w20 = max(span) OVER w20, 0, stddev_samp(span) OVER w20)
        END AS range_vol_stddev20D
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w5 AS (w ROWS 4 PRECEDING),
        w10 AS (w ROWS 9 PRECEDING),
        w20 AS (w ROWS 19 PRECEDING)
)
SELECT symbol, date,
    abs(r) AS price_change_absolute_D, r AS price_change_D, span AS price_range_D,
    price_range_5DMA, (span - price_range_5DMA) / nullif(price_range_5DMA, 0) AS price_range_5DMA_diff,
    return_vol_5D, (abs(r) - return_vol_5D) / nullif(return_vol_5D, 0) AS return_vol_5D_diff,
    return_vol_10D, (abs(r) - return_vol_10D) / nullif(return_vol_10D, 0) AS return_vol_10D_diff,
    ret_vol_stddev20D, (r - ret_vol_stddev20D) / nullif(ret_vol_stddev20D, 0) AS ret_vol_stddev20D_diff,
    range_vol_stddev20D, (span - range_vol_stddev20D) / nullif(range_vol_stddev20D, 0) AS range_vol_stddev20D_diff
FROM rolled
