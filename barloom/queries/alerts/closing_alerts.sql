-- Gainers and losers at each day's close.
-- uses: daily_volatility
WITH rounded AS (
    SELECT symbol, date, round_even(price_change_D * 1e6, 0) / 1e6 AS price_change_D,
        round_even(return_vol_5D * 1e6, 0) / 1e6 AS return_vol_5D
    FROM daily_volatility
)
SELECT *, round_even(price_change_D / nullif(return_vol_5D, 0) * 1e3, 0) / 1e3 AS cd_vol,
    CASE WHEN cd_vol > 0.36 THEN 'cdvol_gainers' WHEN cd_vol < -0.21 THEN 'cdvol_losers' END AS alert_type
FROM rounded
WHERE alert_type IS NOT NULL
