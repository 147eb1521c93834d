-- Forward returns from each alert's own half hour on, by a range join.
-- uses: logged_alerts, session_bars
WITH alerts AS (
    SELECT *, if(isfinite(alert_price), nullif(alert_price, 0), NULL) AS price,
        [date + k::INT FOR k IN range(1, 8) IF isodow(date + k::INT) <= 5] AS weekdays
    FROM logged_alerts
), half_hours AS (
    SELECT symbol, time_bucket(INTERVAL 30 MINUTE, ts) AS ts,
        arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c
    FROM session_bars
    GROUP BY ALL
), paths AS (
    SELECT a.*, ts, h, l, c, row_number() OVER w AS k, first(o) OVER w AS base
    FROM alerts a JOIN half_hours b
        ON b.symbol = a.symbol AND ts >= cutoff AND ts::DATE <= weekdays[4] AND hour(ts) >= 10
    WINDOW w AS (PARTITION BY alert_id ORDER BY ts)
)
SELECT alert_id, symbol, cutoff,
    (max(h) FILTER (ts::DATE <= weekdays[1]) - base) / base AS one_max,
    (min(l) FILTER (ts::DATE <= weekdays[1]) - base) / base AS one_min,
    (arg_max(c, ts) FILTER (ts::DATE <= weekdays[1]) - price) / price AS one_pct,
    (max(h) FILTER (ts::DATE <= weekdays[3]) - base) / base AS three_max,
    (min(l) FILTER (ts::DATE <= weekdays[3]) - base) / base AS three_min,
    (arg_max(c, ts) FILTER (ts::DATE <= weekdays[3]) - price) / price AS three_pct,
    (max(h) FILTER (k <= 4) - base) / base AS twoH_max,
    (min(l) FILTER (k <= 4) - base) / base AS twoH_min,
    (arg_max(c, ts) FILTER (k <= 4) - price) / price AS twoH_pct,
    (max(h) FILTER (k <= 8) - base) / base AS fourH_max,
    (min(l) FILTER (k <= 8) - base) / base AS fourH_min,
    (arg_max(c, ts) FILTER (k <= 8) - price) / price AS fourH_pct,
    weekdays[3] <= (SELECT max(ts)::DATE FROM session_bars) AS label_complete
FROM paths
GROUP BY alert_id, symbol, cutoff, base, price, weekdays
HAVING one_max IS NOT NULL
