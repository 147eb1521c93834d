-- Gainer and loser alerts with the index's put/call features.
-- uses: logged_alerts, pcr_features
SELECT alert_id, symbol, strategy, cutoff, PCR_H, PCR_D, PCR_HD_diff,
    PCR_H_change, PCR_H_change_10std_diff, PCR_H_change8, PCR_H_10MA_diff,
    total_volume_H_change, total_volume_H_change8, total_volume_H_8MA_diff, total_volume_change_10std_diff,
    PCR_D_change, PCR_D_change_10std_diff, PCR_D_change5, PCR_D_10MA_diff
FROM logged_alerts a LEFT JOIN pcr_features f ON underlying = 'ZIDX' AND f.date = a.date AND f.hour = hour(cutoff)
WHERE strategy IN ('gainers_call', 'losers_put')
