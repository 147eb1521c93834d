-- When each symbol set its 30-day high.
-- uses: daily_bars
WITH days AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k FROM daily_bars)
SELECT d.symbol, d.date, e.h AS max_30, e.date AS max_date, (d.k - e.k)::INT AS rows_since
FROM days d LEFT JOIN days e ON e.symbol = d.symbol AND d.k >= 30 AND e.k BETWEEN d.k - 29 AND d.k
QUALIFY row_number() OVER (PARTITION BY d.symbol, d.date ORDER BY e.h DESC, e.k) = 1
