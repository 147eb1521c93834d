-- Volume split into trend, pattern and remainder.
-- uses: numbered_volume
WITH trends AS (
    SELECT *, 13 AS period, if(count(*) OVER w = 13, avg(v) OVER w, NULL) AS trend
    FROM numbered_volume
    WINDOW w AS (PARTITION BY symbol ORDER BY k ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
    UNION ALL
    SELECT *, 24, if(count(*) OVER w = 25, (sum(v) OVER w - (first(v) OVER w + last(v) OVER w) / 2) / 24, NULL)
    FROM numbered_volume
    WINDOW w AS (PARTITION BY symbol ORDER BY k ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
), phases AS (
    SELECT symbol, period, k % period AS phase,
        avg(v - trend) - avg(avg(v - trend)) OVER (PARTITION BY symbol, period) AS seasonal
    FROM trends
    WHERE total >= 2 * period
    GROUP BY symbol, period, phase
)
SELECT symbol, ts, period, v, trend, seasonal, v - trend - seasonal AS residual
FROM (SELECT *, k % period AS phase FROM trends) JOIN phases USING (symbol, period, phase)
