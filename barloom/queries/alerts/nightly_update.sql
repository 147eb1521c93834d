-- The history of alerts, built afresh from all rows.
-- uses: logged_alerts, forward_labels, merge_features, otm_contracts, option_backfill_daily
WITH terms AS (
    SELECT alert_id, list_value(*COLUMNS('^(return|volume)_')) AS term_structure FROM merge_features
), volumes AS (
    SELECT underlying AS symbol, date,
        sum(volume) FILTER (option_type = 'call') AS calls, sum(volume) FILTER (option_type = 'put') AS puts
    FROM option_backfill_daily
    GROUP BY ALL
)
SELECT alert_id, a.symbol, strategy, a.cutoff, l.* EXCLUDE (alert_id, symbol, cutoff), term_structure, contracts,
    coalesce(calls, 0) AS call_volume, coalesce(puts, 0) AS put_volume
FROM logged_alerts a
LEFT JOIN volumes USING (symbol, date)
LEFT JOIN forward_labels l USING (alert_id)
JOIN terms USING (alert_id)
JOIN otm_contracts USING (alert_id)
