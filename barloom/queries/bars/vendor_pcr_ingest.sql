-- Published put/call ratios on traded days.
-- uses: daily_bars
SELECT p.symbol, window_days, date, if(isfinite(value), value, NULL) AS PCR
FROM published_pcr p JOIN daily_bars d ON d.symbol = p.symbol AND p.x = strftime(d.date, '%Y-%m-%dT00:00:00Z')
QUALIFY row_number() OVER (PARTITION BY p.symbol, window_days, date ORDER BY point_id DESC) = 1
