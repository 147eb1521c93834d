-- Cumulative hourly option snapshots.
-- uses: described_snapshots
SELECT underlying, date, hour, contract, option_type, high, low, volume FROM described_snapshots
