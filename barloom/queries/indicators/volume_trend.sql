-- Half-hour return, range and volume averages.
-- uses: session_bars
WITH means AS (
    SELECT *,
        c / lag(c) OVER w - 1 AS std_volatility,
        CASE WHEN count(v) OVER w5 = 5 THEN avg(v) OVER w5 END AS m5,
        CASE WHEN count(v) OVER w10 = 10 THEN avg(v) OVER w10 END AS m10,
        CASE WHEN count(v) OVER w14 = 14 THEN avg(v) OVER w14 END AS m14,
        CASE WHEN count(v) OVER w28 = 28 THEN avg(v) OVER w28 END AS m28,
        CASE WHEN count(v) OVER w56 = 56 THEN avg(v) OVER w56 END AS m56,
        CASE WHEN count(v) OVER w84 = 84 THEN avg(v) OVER w84 END AS m84,
        CASE WHEN count(v) OVER w15 = 15 THEN sum(v) OVER w15 END AS volume_sum15
    FROM session_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts),
        w5 AS (w ROWS 4 PRECEDING),
        w10 AS (w ROWS 9 PRECEDING),
        w14 AS (w ROWS 13 PRECEDING),
        w15 AS (w ROWS 14 PRECEDING),
        w28 AS (w ROWS 27 PRECEDING),
        w56 AS (w ROWS 55 PRECEDING),
        w84 AS (w ROWS 83 PRECEDING)
)
SELECT symbol, ts,
    std_volatility, (h - l) / c AS range_volatility,
    m5 AS volume_5MA, m14 AS volume_14MA, m28 AS volume_28MA, m56 AS volume_56MA, m84 AS volume_84MA,
    (m14 - m56) / nullif(m56, 0) AS volume_14_56MA_diff,
    (m14 - m84) / nullif(m84, 0) AS volume_14_84MA_diff,
    (m28 - m84) / nullif(m84, 0) AS volume_28_84MA_diff,
    volume_sum15, m5 AS volume_sum15_5DMA, m10 AS volume_sum15_10DMA,
    (volume_sum15 - m5) / nullif(m5, 0) AS volume_sum15_5DMA_diff,
    (volume_sum15 - m10) / nullif(m10, 0) AS volume_sum15_10DMA_diff
FROM means
