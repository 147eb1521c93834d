-- Active contracts that are not in the money.
-- uses: described_snapshots, hourly_bars
SELECT underlying, date, hour, contract, option_type, strike, days_to_expiration, o AS underlying_price,
    abs(strike - o) AS distance, volume
FROM described_snapshots JOIN hourly_bars ON symbol = underlying AND ts = date + hour * INTERVAL 1 HOUR
WHERE volume > 0 AND expiration_date > date AND NOT if(option_type = 'call', strike < o, strike > o)
