-- Half-hour volume with each bar's place in its series.
-- uses: session_bars
SELECT symbol, ts, v, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS k,
    count(*) OVER (PARTITION BY symbol) AS total
FROM session_bars
