-- Hourly returns, ranges and their volatility.
-- uses: hourly_bars
WITH moves AS (
    SELECT *,
        c / lag(c) OVER w - 1 AS r,
        v / nullif(lag(v) OVER w, 0) - 1 AS u,
        (h - l) / c AS span
    FROM hourly_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), rolled AS (
    SELECT *,
        CASE WHEN count(span) OVER w8 = 8 THEN avg(span) OVER w8 END AS price_range_8MA,
        CASE WHEN count(abs(r)) OVER w8 = 8 THEN avg(abs(r)) OVER w8 END AS return_vol_8H,
        CASE WHEN count(abs(r)) OVER w40 = 40
            THEN if(min(abs(r)) OVER w40 = max(abs(r)) OVER w40, 0, stddev_samp(abs(r)) OVER w40)
        END AS ret_vol_stddev40H,
        CASE WHEN count(abs(u)) OVER w40 = 40
            THEN if(min(abs(u)) OVER w40 = max(abs(u)) OVER w40, 0, stddev_samp(abs(u)) OVER w40)
        END AS volume_vol_stddev40H,
        CASE WHEN count(span) OVER w40 = 40
            THEN if(min(span) OVER w40 = max(span) OVER w40, 0, stddev_samp(span) OVER w40)
        END AS range_vol_stddev40H
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY ts),
        w8 AS (w ROWS 7 PRECEDING),
        w40 AS (w ROWS 39 PRECEDING)
)
SELECT symbol, ts,
    abs(r) AS price_change_absolute_H, r AS price_change_H, span AS price_range_H,
    price_range_8MA, (span - price_range_8MA) / nullif(price_range_8MA, 0) AS price_range_8MA_diff,
    return_vol_8H, (abs(r) - return_vol_8H) / nullif(return_vol_8H, 0) AS return_vol_8H_diff,
    ret_vol_stddev40H, (r - ret_vol_stddev40H) / nullif(ret_vol_stddev40H, 0) AS ret_vol_stddev40H_diff,
    volume_vol_stddev40H, (u - volume_vol_stddev40H) / nullif(volume_vol_stddev40H, 0) AS volume_vol_stddev40H_diff,
    range_vol_stddev40H, (span - range_vol_stddev40H) / nullif(range_vol_stddev40H, 0) AS range_vol_stddev40H_diff
FROM rolled
