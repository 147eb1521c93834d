-- Hourly snapshots of each week's fixed contracts.
-- uses: option_snapshot_hourly, contract_universe
SELECT week_start, s.*
FROM option_snapshot_hourly s JOIN contract_universe u
    ON u.underlying = s.underlying AND u.contract = s.contract AND week_start = date_trunc('week', date)::DATE
WHERE date NOT IN (SELECT holiday_date FROM holidays)
