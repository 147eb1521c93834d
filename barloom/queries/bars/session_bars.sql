-- The standing half-hour bars of the regular session.
WITH standing AS (
    SELECT *, epoch_ms(t) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS ts
    FROM bars
    WHERE least(o, h, l, c) > 0 AND v >= 0
        AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND isfinite(v)
    QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY bar_id DESC) = 1
)
SELECT symbol, t, ts, ts::DATE AS date, hour(ts)::INT AS hour, minute(ts)::INT AS minute,
    (isodow(ts) - 1)::INT AS day_of_week, o, h, l, c, v, if(isfinite(vw), vw, NULL) AS vw, n
FROM standing
WHERE isodow(ts) <= 5 AND ts::TIME >= TIME '09:30' AND ts::TIME < TIME '16:00'
