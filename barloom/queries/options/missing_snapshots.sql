-- Trading hours without an option snapshot.
-- uses: listed_days, option_snapshot_hourly
SELECT underlying, date, hour, count(*) OVER (PARTITION BY underlying, date) = 6 AS whole_day
FROM (SELECT *, unnest(range(10, 16))::INT AS hour FROM listed_days)
ANTI JOIN option_snapshot_hourly USING (underlying, date, hour)
