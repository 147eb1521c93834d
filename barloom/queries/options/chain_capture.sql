-- The last capture of each wanted contract in each hour.
WITH responses AS (
    SELECT *, captured_at AT TIME ZONE 'America/New_York' AS ts, expiration_date - ts::DATE AS ahead
    FROM chain_responses
    WHERE http_status = 200
), elements AS (
    SELECT * EXCLUDE (results), unnest(results) AS e, generate_subscripts(results, 1) AS place
    FROM responses
    WHERE if(
        underlying IN (SELECT symbol FROM universes WHERE universe = 'index'),
        ahead BETWEEN 0 AND 20 AND isodow(expiration_date) <= 5,
        ahead BETWEEN 0 AND 21 AND isodow(expiration_date) = 5
    )
)
SELECT underlying, ts::DATE AS date, hour(ts)::INT AS hour, e.details.ticker AS contract, contract_type AS option_type,
    expiration_date, e.details.strike_price, e.day.open, e.day.high, e.day.low, e.day.close, e.day.previous_close,
    e.day.change, e.day.change_percent, e.day.vwap, e.day.volume, e.day.last_updated
FROM elements
WHERE contract IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY underlying, date, hour, contract ORDER BY captured_at DESC, response_id DESC, place DESC
) = 1
