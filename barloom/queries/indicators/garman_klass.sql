-- Annualised range-based volatility.
-- uses: daily_bars
SELECT symbol, day_count, sqrt(if(variance >= 0, 252 * variance, NULL)) AS volatility
FROM (
    SELECT symbol, count(*) AS day_count, avg(0.5 * ln(h / l) ^ 2 - (2 * ln(2) - 1) * ln(c / o) ^ 2) AS variance
    FROM daily_bars
    GROUP BY symbol
)
