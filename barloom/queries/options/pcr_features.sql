-- Put/call features, by rebuilding the lookback's series for every snapshot.
-- uses: put_call_ratio
WITH seen AS (
    SELECT struct_pack(a.underlying, a.date, a.hour) AS snapshot, b.*,
        b.hour = max(b.hour) OVER (PARTITION BY a.underlying, a.date, a.hour, b.date) AS ends_day
    FROM put_call_ratio a JOIN put_call_ratio b
        ON b.underlying = a.underlying AND b.date >= a.date - 28 AND (b.date, b.hour) <= (a.date, a.hour)
), series AS (
    SELECT snapshot, date, hour, 'PCR_H' AS measure, PCR_H AS x FROM seen
    UNION ALL SELECT snapshot, date, hour, 'total_volume_H', total_volume_H FROM seen
    UNION ALL SELECT snapshot, date, hour, 'PCR_D', PCR_D FROM seen WHERE ends_day
), filled AS (
    SELECT *, last_value(x IGNORE NULLS) OVER (PARTITION BY snapshot, measure ORDER BY date, hour) AS f FROM series
), changes AS (
    SELECT *, f / lag(f) OVER w - 1 AS r1, f / lag(f, 5) OVER w - 1 AS r5, f / lag(f, 8) OVER w - 1 AS r8
    FROM filled
    WINDOW w AS (PARTITION BY snapshot, measure ORDER BY date, hour)
), ends AS (
    SELECT snapshot.underlying, date, hour, measure, r1, r5, r8,
        CASE WHEN count(r1) OVER w10 = 10
            THEN if(min(r1) OVER w10 = max(r1) OVER w10, 0, stddev_samp(r1) OVER w10) END AS deviation,
        CASE WHEN count(x) OVER w8 = 8 THEN avg(x) OVER w8 END AS mean8,
        CASE WHEN count(x) OVER w10 = 10 THEN avg(x) OVER w10 END AS mean10,
        (r1 - deviation) / nullif(deviation, 0) AS deviation_gap,
        (x - mean8) / nullif(mean8, 0) AS gap8,
        (x - mean10) / nullif(mean10, 0) AS gap10
    FROM changes
    WINDOW w AS (PARTITION BY snapshot, measure ORDER BY date, hour),
        w8 AS (w ROWS 7 PRECEDING),
        w10 AS (w ROWS 9 PRECEDING)
    QUALIFY lead(hour) OVER w IS NULL
)
SELECT underlying, date, hour, total_volume_H, total_volume_D, PCR_H, PCR_D, PCR_HD_diff,
    max(r1) FILTER (measure = 'PCR_H') AS PCR_H_change,
    max(r8) FILTER (measure = 'PCR_H') AS PCR_H_change8,
    max(deviation) FILTER (measure = 'PCR_H') AS PCR_H_change_10std,
    max(deviation_gap) FILTER (measure = 'PCR_H') AS PCR_H_change_10std_diff,
    max(mean10) FILTER (measure = 'PCR_H') AS PCR_H_10MA,
    max(gap10) FILTER (measure = 'PCR_H') AS PCR_H_10MA_diff,
    max(r1) FILTER (measure = 'PCR_D') AS PCR_D_change,
    max(r5) FILTER (measure = 'PCR_D') AS PCR_D_change5,
    max(deviation) FILTER (measure = 'PCR_D') AS PCR_D_change_10std,
    max(deviation_gap) FILTER (measure = 'PCR_D') AS PCR_D_change_10std_diff,
    max(mean10) FILTER (measure = 'PCR_D') AS PCR_D_10MA,
    max(gap10) FILTER (measure = 'PCR_D') AS PCR_D_10MA_diff,
    max(r1) FILTER (measure = 'total_volume_H') AS total_volume_H_change,
    max(r8) FILTER (measure = 'total_volume_H') AS total_volume_H_change8,
    max(mean8) FILTER (measure = 'total_volume_H') AS total_volume_H_8MA,
    max(gap8) FILTER (measure = 'total_volume_H') AS total_volume_H_8MA_diff,
    max(deviation) FILTER (measure = 'total_volume_H') AS total_volume_change_10std,
    max(deviation_gap) FILTER (measure = 'total_volume_H') AS total_volume_change_10std_diff
FROM put_call_ratio JOIN ends USING (underlying, date, hour)
GROUP BY ALL
