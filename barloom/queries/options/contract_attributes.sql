-- Standing option bars with the parts of their contract id.
WITH parsed AS (
    SELECT *, epoch_ms(t) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS ts,
        regexp_extract(
            contract, '^O:([A-Z0-9]+)([0-9]{6})([CP])([0-9]{8})$', ['root', 'expiry', 'side', 'strike']
        ) AS piece,
        try_strptime('20' || piece['expiry'], '%Y%m%d')::DATE AS expiration_date
    FROM option_bars
    WHERE least(o, h, l, c) > 0 AND v >= 0
        AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND isfinite(v)
)
SELECT underlying, contract, t, ts::DATE AS date, hour(ts)::INT AS hour, piece.root AS root, expiration_date,
    if(piece.side = 'C', 'call', 'put') AS option_type, try_cast(piece.strike AS INT) / 1000 AS strike,
    (expiration_date - ts::DATE)::INT AS days_to_expiration, v > 0 AND days_to_expiration > 0 AS active, h, l, v
FROM parsed
WHERE expiration_date IS NOT NULL AND isodow(ts) <= 5
QUALIFY row_number() OVER (PARTITION BY underlying, contract, t ORDER BY bar_id DESC) = 1
