-- The daily volume cycle against the weekly one.
-- uses: numbered_volume
WITH cycles AS (
    SELECT *,
        sum(v) OVER (w ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING) / 14 AS daily_cycle,
        sum(v) OVER (w ROWS BETWEEN 35 PRECEDING AND 34 FOLLOWING) / 70 AS weekly_cycle,
        daily_cycle - weekly_cycle AS x,
        nullif(stddev_pop(v) OVER (PARTITION BY symbol), 0) AS deviation
    FROM numbered_volume
    WHERE total >= 70
    WINDOW w AS (PARTITION BY symbol ORDER BY k)
), scores AS (
    SELECT *,
        CASE WHEN k + 1 >= total // 10
            THEN if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / (stddev_samp(x) OVER w + 1e-8)) END AS z
    FROM cycles
    WINDOW w AS (PARTITION BY symbol ORDER BY k ROWS total // 10 - 1 PRECEDING)
)
SELECT symbol, ts, daily_cycle, weekly_cycle, x AS cycle_difference,
    coalesce(z, arg_min(z, k) OVER (PARTITION BY symbol)) AS volume_cycle_z_scores,
    daily_cycle / deviation AS daily_volume_cycle_strength, weekly_cycle / deviation AS weekly_volume_cycle_strength
FROM scores
