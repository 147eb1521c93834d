-- Hourly snapshots of near expiries around each day's close.
-- uses: described_snapshots, listed_days, daily_bars
SELECT underlying, date, hour, contract, option_type, high, low, volume
FROM described_snapshots
JOIN listed_days USING (underlying, date)
JOIN (SELECT symbol AS underlying, date, c FROM daily_bars) USING (underlying, date)
WHERE root = underlying AND days_to_expiration BETWEEN 0 AND 21 AND isodow(expiration_date) IN (1, 3, 5)
    AND strike % 0.5 = 0 AND strike >= floor(0.70e0 * c) AND strike < ceil(1.30e0 * c)
