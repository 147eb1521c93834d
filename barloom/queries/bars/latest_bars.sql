-- Each symbol's last session bar.
-- uses: session_bars
SELECT symbol, ts, o, h, l, c, v FROM session_bars QUALIFY t = max(t) OVER (PARTITION BY symbol)
