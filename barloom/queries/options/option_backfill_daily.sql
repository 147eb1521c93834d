-- Daily snapshots under the rules for stocks and index funds.
-- uses: contract_attributes, expiry_schedule, listed_days, daily_bars
WITH wanted AS (
    SELECT underlying, date, expiration_date,
        if(is_index, min(expiration_date) OVER (PARTITION BY underlying, date), week_anchor) AS pricing_day
    FROM expiry_schedule JOIN listed_days USING (underlying, date)
    WHERE policy = if(is_index, 'index_daily', 'three_fridays')
)
SELECT underlying, date, contract, option_type, max(h) AS high, min(l) AS low, sum(v) AS volume
FROM contract_attributes
JOIN wanted USING (underlying, date, expiration_date)
JOIN (SELECT symbol AS underlying, date AS pricing_day, c FROM daily_bars) USING (underlying, pricing_day)
WHERE root = underlying AND strike % 0.5 = 0 AND strike >= floor(0.85e0 * c) AND strike < ceil(1.15e0 * c)
GROUP BY ALL
