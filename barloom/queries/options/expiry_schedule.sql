-- The wanted expiries under each policy, listed from a base day and offsets.
-- uses: listed_days
WITH policies AS (
    SELECT underlying, date, unnest([
        {policy: 'three_fridays', base: date_trunc('week', date - 1)::DATE, offsets: [4, 11, 18], days: [5]},
        {policy: 'mon_wed_fri', base: date, offsets: range(22), days: [1, 3, 5]},
        {policy: 'two_weeks', base: date_trunc('week', date)::DATE, offsets: range(5) || range(7, 12),
            days: if(is_mwf, [1, 3, 5], range(1, 6))},
        {policy: 'index_daily', base: date, offsets: range(5) || range(7, 15),
            days: if(is_mwf, [1, 3, 5], range(1, 6))},
        {policy: 'live_chain', base: date, offsets: range(if(is_index, 21, 22)), days: if(is_index, range(1, 6), [5])},
        {policy: 'alert_pair', base: date_trunc('week', date)::DATE, offsets: [4, 11], days: [5]}
    ], recursive := true)
    FROM listed_days
)
SELECT underlying, date, policy, expiration_date
FROM (SELECT *, base + unnest(offsets)::INT AS expiration_date FROM policies)
WHERE list_contains(days, isodow(expiration_date))
