-- Three market prices around each alert.
-- uses: logged_alerts, hourly_bars, daily_bars
SELECT alert_id, a.symbol, cutoff, own.o AS hour_open, earlier.c AS prior_hour_close, d.c AS day_close
FROM logged_alerts a
LEFT JOIN hourly_bars own ON own.symbol = a.symbol AND own.ts = date_trunc('hour', cutoff)
LEFT JOIN hourly_bars earlier ON earlier.symbol = a.symbol AND earlier.ts = date_trunc('hour', cutoff) - INTERVAL 1 HOUR
LEFT JOIN daily_bars d ON d.symbol = a.symbol AND d.date = a.date
