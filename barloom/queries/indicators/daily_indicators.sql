-- The retrospective daily table, paced as of 15:00.
-- uses: daily_bars, daily_momentum, money_flow, directional_index, macd_histogram, bollinger_bands
WITH moves AS (
    SELECT *,
        row_number() OVER w AS k,
        if(k > 2, 7 * v / 6, NULL) AS paced,
        paced / nullif(lag(v) OVER w, 0) - 1 AS v_diff_pct,
        c / lag(c, 1) OVER w - 1 AS close_diff,
        c / lag(c, 3) OVER w - 1 AS close_diff3,
        c / lag(c, 5) OVER w - 1 AS close_diff5,
        (h - l) / c AS range_vol,
        coalesce(c - lag(c) OVER w, 0) AS d
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), rolled AS (
    SELECT *,
        if(k > 7 AND count(c) OVER w7 = 7, regr_slope(c, k) OVER w7, NULL) AS price7,
        if(k > 14 AND count(c) OVER w14 = 14, regr_slope(c, k) OVER w14, NULL) AS price14,
        if(k > 7 AND count(paced) OVER w7 = 7, regr_slope(paced, k) OVER w7, NULL) AS vol7,
        if(k > 14 AND count(paced) OVER w14 = 14, regr_slope(paced, k) OVER w14, NULL) AS vol14,
        stddev_samp(close_diff) OVER (PARTITION BY symbol) AS oneD_stddev50,
        stddev_samp(close_diff3) OVER (PARTITION BY symbol) AS threeD_stddev50,
        CASE WHEN count(range_vol) OVER w5 = 5 THEN avg(range_vol) OVER w5 END AS range_vol5MA,
        CASE WHEN count(range_vol) OVER w10 = 10 THEN avg(range_vol) OVER w10 END AS range_vol10MA,
        CASE WHEN count(range_vol) OVER w25 = 25 THEN avg(range_vol) OVER w25 END AS range_vol25MA,
        CASE WHEN count(c) OVER w10 = 10 THEN avg(c) OVER w10 END AS price_10MA,
        CASE WHEN count(c) OVER w25 = 25 THEN avg(c) OVER w25 END AS price_25MA,
        CASE WHEN count(paced) OVER w10 = 10 THEN avg(paced) OVER w10 END AS volume_10MA,
        CASE WHEN count(paced) OVER w25 = 25 THEN avg(paced) OVER w25 END AS volume_25MA,
        CASE WHEN count(*) OVER w3 = 3
            THEN 100 * sum(greatest(d, 0)) OVER w3 / nullif(sum(abs(d)) OVER w3, 0) END AS rsi3,
        CASE WHEN count(*) OVER w5 = 5
            THEN 100 * sum(greatest(d, 0)) OVER w5 / nullif(sum(abs(d)) OVER w5, 0) END AS rsi5
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w3 AS (w ROWS 2 PRECEDING),
        w5 AS (w ROWS 4 PRECEDING),
        w7 AS (w ROWS 6 PRECEDING),
        w10 AS (w ROWS 9 PRECEDING),
        w14 AS (w ROWS 13 PRECEDING),
        w25 AS (w ROWS 24 PRECEDING)
)
SELECT symbol, date, paced AS adjusted_volume, v_diff_pct, price7, price14, vol7, vol14,
    close_diff, close_diff3, close_diff5, oneD_stddev50, threeD_stddev50,
    range_vol, range_vol5MA, range_vol10MA, range_vol25MA, price_10MA, price_25MA, volume_10MA, volume_25MA,
    100 * (c - price_10MA) / nullif(price_10MA, 0) AS price_10DDiff,
    100 * (c - price_25MA) / nullif(price_25MA, 0) AS price_25DDiff,
    100 * (paced - volume_10MA) / nullif(volume_10MA, 0) AS volume_10DDiff,
    100 * (paced - volume_25MA) / nullif(volume_25MA, 0) AS volume_25DDiff,
    rsi, rsi3, rsi5, roc, roc3, roc5, cmf, adx, macd, bbu, bbl, bbm, bb_spread, bb_trend, bb_category
FROM rolled
JOIN daily_momentum USING (symbol, date)
JOIN money_flow USING (symbol, date)
JOIN directional_index USING (symbol, date)
JOIN macd_histogram USING (symbol, date)
JOIN bollinger_bands USING (symbol, date)
