-- Put/call ratios pooled over 1, 6 and 60 snapshots.
-- uses: option_snapshot_hourly
WITH sides AS (
    SELECT underlying, date, hour,
        sum(if(option_type = 'call', volume, 0)) AS calls, sum(if(option_type = 'put', volume, 0)) AS puts
    FROM option_snapshot_hourly
    GROUP BY ALL
), seen AS (
    SELECT a.underlying, a.date, a.hour, b.calls, b.puts,
        row_number() OVER (PARTITION BY a.underlying, a.date, a.hour ORDER BY b.date DESC, b.hour DESC) AS age
    FROM sides a JOIN sides b
        ON b.underlying = a.underlying AND b.date >= a.date - 28 AND (b.date, b.hour) <= (a.date, a.hour)
)
SELECT underlying, date, hour,
    sum(puts) FILTER (age <= 1) / nullif(sum(calls) FILTER (age <= 1), 0) AS hour_pcr,
    sum(puts) FILTER (age <= 6) / nullif(sum(calls) FILTER (age <= 6), 0) AS day_pcr,
    sum(puts) FILTER (age <= 60) / nullif(sum(calls) FILTER (age <= 60), 0) AS ten_day_pcr,
    100 * (hour_pcr - day_pcr) / nullif(day_pcr, 0) AS hour_pcr_dff1D,
    100 * (hour_pcr - ten_day_pcr) / nullif(ten_day_pcr, 0) AS hour_pcr_dff10D,
    100 * (day_pcr - ten_day_pcr) / nullif(ten_day_pcr, 0) AS day_pcr_dff10D
FROM seen
GROUP BY underlying, date, hour
