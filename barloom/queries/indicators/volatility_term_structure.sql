-- Mean absolute changes at each full hour, by rebuilding all three series for every cutoff.
-- uses: session_minutes, session_bars
WITH cutoffs AS (
    SELECT DISTINCT symbol, date + unnest(range(hour + 1, 16)) * INTERVAL 1 HOUR AS cutoff FROM session_minutes
), buckets AS (
    SELECT symbol, 'M' AS unit, ts AS bucket, ts, c, v FROM session_minutes
    UNION ALL SELECT symbol, 'H', date_trunc('hour', ts), ts, c, v FROM session_bars
    UNION ALL SELECT symbol, 'D', date::TIMESTAMP, ts, c, v FROM session_bars
), series AS (
    SELECT symbol, cutoff, unit, bucket, arg_max(c, ts) AS c, sum(v) AS v
    FROM cutoffs JOIN buckets USING (symbol)
    WHERE ts < cutoff
    GROUP BY ALL
), changes AS (
    SELECT symbol, cutoff, unit, row_number() OVER w AS age,
        abs(c / lead(c) OVER w - 1) AS r, abs(v / nullif(lead(v) OVER w, 0) - 1) AS u
    FROM series
    WINDOW w AS (PARTITION BY symbol, cutoff, unit ORDER BY bucket DESC)
), means AS (
    SELECT symbol, cutoff, age || unit AS term,
        if(count(r) OVER w = age, avg(r) OVER w, NULL) AS r, if(count(u) OVER w = age, avg(u) OVER w, NULL) AS u
    FROM changes
    WINDOW w AS (PARTITION BY symbol, cutoff, unit ORDER BY age)
)
SELECT symbol, cutoff,
    max(r) FILTER (term = '15M') AS return_vol_15M,
    max(r) FILTER (term = '30M') AS return_vol_30M,
    max(r) FILTER (term = '60M') AS return_vol_60M,
    max(r) FILTER (term = '120M') AS return_vol_120M,
    max(r) FILTER (term = '240M') AS return_vol_240M,
    max(r) FILTER (term = '450M') AS return_vol_450M,
    max(r) FILTER (term = '4H') AS return_vol_4H,
    max(r) FILTER (term = '8H') AS return_vol_8H,
    max(r) FILTER (term = '16H') AS return_vol_16H,
    max(r) FILTER (term = '3D') AS return_vol_3D,
    max(r) FILTER (term = '5D') AS return_vol_5D,
    max(r) FILTER (term = '10D') AS return_vol_10D,
    max(r) FILTER (term = '30D') AS return_vol_30D,
    max(u) FILTER (term = '15M') AS volume_vol_15M,
    max(u) FILTER (term = '30M') AS volume_vol_30M,
    max(u) FILTER (term = '60M') AS volume_vol_60M,
    max(u) FILTER (term = '120M') AS volume_vol_120M,
    max(u) FILTER (term = '240M') AS volume_vol_240M,
    max(u) FILTER (term = '450M') AS volume_vol_450M,
    max(u) FILTER (term = '4H') AS volume_vol_4H,
    max(u) FILTER (term = '8H') AS volume_vol_8H,
    max(u) FILTER (term = '16H') AS volume_vol_16H,
    max(u) FILTER (term = '3D') AS volume_vol_3D,
    max(u) FILTER (term = '5D') AS volume_vol_5D,
    max(u) FILTER (term = '10D') AS volume_vol_10D,
    max(u) FILTER (term = '30D') AS volume_vol_30D,
    return_vol_15M - return_vol_240M AS return_spread_15M_240M,
    return_spread_15M_240M / nullif(return_vol_240M, 0) AS return_spread_15M_240M_pct,
    return_vol_30M - return_vol_240M AS return_spread_30M_240M,
    return_spread_30M_240M / nullif(return_vol_240M, 0) AS return_spread_30M_240M_pct,
    return_vol_4H - return_vol_16H AS return_spread_4H_16H,
    return_spread_4H_16H / nullif(return_vol_16H, 0) AS return_spread_4H_16H_pct,
    return_vol_3D - return_vol_10D AS return_spread_3D_10D,
    return_spread_3D_10D / nullif(return_vol_10D, 0) AS return_spread_3D_10D_pct,
    return_vol_3D - return_vol_30D AS return_spread_3D_30D,
    return_spread_3D_30D / nullif(return_vol_30D, 0) AS return_spread_3D_30D_pct,
    volume_vol_240M - volume_vol_450M AS volume_spread_240M_450M,
    volume_spread_240M_450M / nullif(volume_vol_450M, 0) AS volume_spread_240M_450M_pct,
    volume_vol_8H - volume_vol_16H AS volume_spread_8H_16H,
    volume_spread_8H_16H / nullif(volume_vol_16H, 0) AS volume_spread_8H_16H_pct,
    volume_vol_3D - volume_vol_10D AS volume_spread_3D_10D,
    volume_spread_3D_10D / nullif(volume_vol_10D, 0) AS volume_spread_3D_10D_pct,
    volume_vol_3D - volume_vol_30D AS volume_spread_3D_30D,
    volume_spread_3D_30D / nullif(volume_vol_30D, 0) AS volume_spread_3D_30D_pct
FROM means
GROUP BY symbol, cutoff
