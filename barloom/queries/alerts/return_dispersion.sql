-- Return dispersion and average range as of each alert's date.
-- uses: logged_alerts, daily_bars
WITH series AS (
    SELECT alert_id, a.symbol, cutoff, row_number() OVER w AS age, (h - l) / c AS span,
        c / lead(c, 1) OVER w - 1 AS r1, c / lead(c, 3) OVER w - 1 AS r3, c / lead(c, 5) OVER w - 1 AS r5
    FROM logged_alerts a LEFT JOIN daily_bars d ON d.symbol = a.symbol AND d.date BETWEEN a.date - 145 AND a.date
    WINDOW w AS (PARTITION BY alert_id ORDER BY d.date DESC)
)
SELECT alert_id, symbol, cutoff,
    stddev_pop(r1) FILTER (age <= 70) AS oneD_stddev100,
    stddev_pop(r1) FILTER (age <= 50) AS oneD_stddev50,
    stddev_pop(r3) FILTER (age <= 70) AS threeD_stddev100,
    stddev_pop(r3) FILTER (age <= 50) AS threeD_stddev50,
    stddev_pop(r5) FILTER (age <= 70) AS fiveD_stddev100,
    stddev_pop(r5) FILTER (age <= 50) AS fiveD_stddev50,
    max(span) FILTER (age = 1) AS range_vol,
    if(count(span) >= 5, avg(span) FILTER (age <= 5), NULL) AS range_vol5MA,
    if(count(span) >= 10, avg(span) FILTER (age <= 10), NULL) AS range_vol10MA,
    if(count(span) >= 25, avg(span) FILTER (age <= 25), NULL) AS range_vol25MA
FROM series
GROUP BY alert_id, symbol, cutoff
