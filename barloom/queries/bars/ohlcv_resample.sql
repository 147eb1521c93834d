-- Hourly and daily bars in one table.
-- uses: hourly_bars, daily_bars
SELECT symbol, 'hour' AS grain, ts, o, h, l, c, v, bar_count FROM hourly_bars
UNION ALL
SELECT symbol, 'day', date::TIMESTAMP, o, h, l, c, v, bar_count FROM daily_bars
