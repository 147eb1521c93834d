-- Both stored feature sets, numbered within each slot.
-- uses: snapshot_scan
SELECT desk, cutoff,
    (row_number() OVER (PARTITION BY desk, cutoff ORDER BY dataset = 'big', line) - 1)::INT AS position,
    dataset AS source, symbol,
    alert_price, price_change_D, return_vol_5D, return_vol_10D, return_vol_8H, range_volatility
FROM snapshot_scan
WHERE dataset IN ('small', 'big')
