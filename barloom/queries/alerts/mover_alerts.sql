-- Symbols far from their previous close.
-- uses: partial_day_bar
SELECT symbol, cutoff, if(close_diff > 0, 'gt', 'lt') AS alert_type, c AS alert_price, close_diff
FROM partial_day_bar
WHERE abs(close_diff) > 0.025
