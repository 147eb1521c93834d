-- Exact distributions of the archived alert features.
-- uses: trend_snapshots
WITH long AS (
    UNPIVOT trend_snapshots
    ON volume_14_56MA_diff, volume_cycle_z_scores, return_vol_8H, range_volatility, cd_vol
    INTO NAME feature VALUE x
), grouped AS (
    SELECT feature, 'all' AS dimension, 'all' AS group_value, x FROM long
    UNION ALL SELECT feature, 'hour', hour(cutoff)::TEXT, x FROM long
    UNION ALL SELECT feature, 'day_of_week', (isodow(cutoff) - 1)::TEXT, x FROM long
    UNION ALL SELECT feature, 'year', year(cutoff)::TEXT, x FROM long
    UNION ALL SELECT feature, 'universe', universe, x FROM long JOIN (SELECT DISTINCT * FROM universes) USING (symbol)
)
SELECT feature, dimension, group_value,
    count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.1) AS p10,
    quantile_cont(x, 0.3) AS p30,
    quantile_cont(x, 0.4) AS p40,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.6) AS p60,
    quantile_cont(x, 0.7) AS p70,
    quantile_cont(x, 0.9) AS p90,
    max(x) AS maximum
FROM grouped
GROUP BY ALL
