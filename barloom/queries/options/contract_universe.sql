-- Every contract to request each week.
-- uses: listed_days, daily_bars
WITH weeks AS (
    SELECT DISTINCT underlying, date_trunc('week', date)::DATE AS week_start,
        week_start + (week_start IN (SELECT holiday_date FROM holidays))::INT AS pricing_day
    FROM listed_days
), strikes AS (
    SELECT underlying, week_start, unnest(range(2 * floor(0.75e0 * c)::BIGINT, 2 * ceil(1.25e0 * c)::BIGINT)) AS halves
    FROM weeks JOIN daily_bars ON symbol = underlying AND date = pricing_day
), expiries AS (
    SELECT *, week_start + unnest([4, 11, 18]) AS expiration_date FROM strikes
)
SELECT underlying, week_start,
    printf('O:%s%s%s%08d', underlying, strftime(expiration_date, '%y%m%d'), upper(option_type[1]), halves * 500)
        AS contract,
    expiration_date, option_type, halves / 2 AS strike
FROM (SELECT *, unnest(['call', 'put']) AS option_type FROM expiries)
