-- Alerts beside the volatility term structure.
-- uses: logged_alerts, volatility_term_structure
SELECT symbol, cutoff, alert_id, strategy,
    CASE WHEN a.symbol IS NULL THEN 'features' WHEN v.symbol IS NULL THEN 'alerts' ELSE 'both' END AS found_in,
    v.* EXCLUDE (symbol, cutoff)
FROM logged_alerts a FULL JOIN volatility_term_structure v USING (symbol, cutoff)
