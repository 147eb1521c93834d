-- Every cutoff of every trading day that the bars span.
-- uses: session_bars
WITH span AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM session_bars
), days AS (
    SELECT date, date_trunc('week', date - 1)::DATE AS monday,
        [date + k::INT FOR k IN range(1, 8) IF isodow(date + k::INT) <= 5] AS weekdays
    FROM span
    WHERE isodow(date) <= 5 AND date NOT IN (SELECT holiday_date FROM holidays)
)
SELECT date + TIME '10:00' + unnest(range(12)) * INTERVAL 30 MINUTE AS cutoff, date,
    if(monday IN (SELECT holiday_date FROM holidays), monday + 1, monday) AS week_anchor,
    weekdays[1] AS exit_1d, weekdays[3] AS exit_3d
FROM days
