-- Alert prices against five-minute opens.
-- uses: logged_alerts
WITH opens AS (
    SELECT symbol, epoch_ms(t) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS cutoff,
        arg_max(o, bar_id) AS validation_price
    FROM minute_bars
    WHERE multiplier = 5 AND least(o, h, l, c) > 0 AND v >= 0
        AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND isfinite(v)
    GROUP BY ALL
), priced AS (
    SELECT alert_id, symbol, cutoff, if(isfinite(alert_price), alert_price, NULL) AS alert_price, validation_price
    FROM logged_alerts LEFT JOIN opens USING (symbol, cutoff)
)
SELECT *, abs((validation_price - alert_price) / nullif(alert_price, 0)) AS validation_pct,
    if(validation_pct < 0.01, 'PASS', 'FAIL') AS validation
FROM priced
