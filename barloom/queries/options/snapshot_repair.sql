-- Trading hours without a backfilled option snapshot, and why.
-- uses: listed_days, option_backfill_hourly, described_snapshots, daily_bars
SELECT underlying, date, hour, count(*) OVER (PARTITION BY underlying, date) = 6 AS whole_day,
    CASE WHEN c IS NULL THEN 'no_close' WHEN has_traded THEN 'none_wanted' ELSE 'no_bars' END AS reason
FROM (SELECT underlying, date, unnest(range(10, 16))::INT AS hour FROM listed_days)
ANTI JOIN option_backfill_hourly USING (underlying, date, hour)
LEFT JOIN (SELECT symbol AS underlying, date, c FROM daily_bars) USING (underlying, date)
LEFT JOIN (
    SELECT DISTINCT underlying, date, hour, true AS has_traded FROM described_snapshots WHERE root = underlying
) USING (underlying, date, hour)
