-- The autocorrelation of half-hour volume.
-- uses: numbered_volume
WITH centred AS (
    SELECT symbol, k, if(min(v) OVER w = max(v) OVER w, 0, v - avg(v) OVER w) AS x
    FROM numbered_volume
    WINDOW w AS (PARTITION BY symbol)
), products AS (
    SELECT a.symbol, lag, sum(a.x * b.x) AS product
    FROM (SELECT *, unnest(range(99))::INT AS lag FROM centred) a
    JOIN centred b ON b.symbol = a.symbol AND b.k = a.k + lag
    GROUP BY ALL
)
SELECT symbol, lag, product / nullif(first(product) OVER (PARTITION BY symbol ORDER BY lag), 0) AS acf
FROM products
