-- The archived trend rows, with their move in units of volatility.
-- uses: snapshot_scan
SELECT *, round_even((price_change_D / nullif(return_vol_5D, 0)) * 1e3, 0) / 1e3 AS cd_vol
FROM snapshot_scan
WHERE dataset = 'trend'
