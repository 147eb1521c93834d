-- Cumulative hourly option snapshots, with the parts of each contract id.
-- uses: contract_attributes
SELECT underlying, date, full_hour::INT AS hour, contract, option_type, root, expiration_date, strike,
    days_to_expiration, max(h) AS high, min(l) AS low, sum(v) AS volume
FROM (SELECT *, unnest(range(greatest(hour, 10), 16)) AS full_hour FROM contract_attributes WHERE hour >= 9)
GROUP BY ALL
