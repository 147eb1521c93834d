-- Whole-day option snapshots.
-- uses: contract_attributes
SELECT underlying, date, contract, option_type, max(h) AS high, min(l) AS low, sum(v) AS volume
FROM contract_attributes
GROUP BY ALL
