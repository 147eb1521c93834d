-- Hourly and day-so-far put/call ratios.
-- uses: described_snapshots
SELECT underlying, date, hour,
    sum(volume) FILTER (option_type = 'call') AS call_volume_H,
    sum(volume) FILTER (option_type = 'put') AS put_volume_H,
    call_volume_H + put_volume_H AS total_volume_H, put_volume_H / call_volume_H AS PCR_H,
    sum(call_volume_H) OVER w AS call_volume_D, sum(put_volume_H) OVER w AS put_volume_D,
    call_volume_D + put_volume_D AS total_volume_D, put_volume_D / call_volume_D AS PCR_D,
    PCR_H - PCR_D AS PCR_HD_diff
FROM described_snapshots
WHERE volume > 0 AND expiration_date > date
GROUP BY underlying, date, hour
WINDOW w AS (PARTITION BY underlying, date ORDER BY hour)
