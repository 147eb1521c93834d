-- Alerts from the archive, per ticker list.
-- uses: trend_snapshots
WITH matches AS (
    SELECT *, unnest([
        if(cd_vol > 0.36, 'cdvol_gainers', NULL),
        if(cd_vol < -0.21, 'cdvol_losers', NULL),
        if(volume_14_56MA_diff > 0.078, 'volume_diff', NULL)
    ]) AS alert_type
    FROM trend_snapshots JOIN (SELECT DISTINCT * FROM universes) USING (symbol)
)
SELECT universe, file_path, line, alert_type, symbol, cutoff, alert_price, cd_vol, volume_14_56MA_diff
FROM matches
WHERE alert_type IS NOT NULL
