-- Hourly put/call ratios from option-chain captures.
-- uses: chain_capture
SELECT underlying, date, hour,
    (sum(volume) FILTER (option_type = 'call'))::BIGINT AS call_volume,
    (sum(volume) FILTER (option_type = 'put'))::BIGINT AS put_volume,
    call_volume + put_volume AS total_volume_H, put_volume / call_volume AS PCR_H
FROM chain_capture
WHERE volume > 0 AND expiration_date > date
GROUP BY underlying, date, hour
