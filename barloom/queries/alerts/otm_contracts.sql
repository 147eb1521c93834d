-- Out-of-the-money contracts for each alert.
-- uses: logged_alerts, contract_attributes
WITH alerts AS (
    SELECT *, if(ends_with(strategy, '_put'), 'put', 'call') AS option_type,
        date + ((12 - isodow(date)) % 7)::INT AS expiry_1wk, date + ((26 - isodow(date)) % 14)::INT AS expiry_2wk
    FROM logged_alerts
), strikes AS (
    SELECT DISTINCT alert_id, abs(strike - alert_price) AS distance,
        upper(a.option_type[1]) || right(contract, 8) AS ending
    FROM alerts a JOIN contract_attributes b
        ON underlying = symbol AND root = symbol AND b.option_type = a.option_type AND expiration_date = expiry_1wk
    WHERE b.date <= a.date AND isfinite(alert_price)
        AND if(a.option_type = 'call', strike > alert_price, strike < alert_price)
), ladders AS (
    SELECT alert_id, list(ending ORDER BY distance) AS endings FROM strikes GROUP BY alert_id
)
SELECT alert_id, symbol, option_type, expiry_1wk, expiry_2wk,
    coalesce(
        [symbol || strftime(expiry_2wk, '%y%m%d') || e FOR e IN endings]
            || [symbol || strftime(expiry_1wk, '%y%m%d') || e FOR e IN endings],
        []
    ) AS contracts
FROM alerts LEFT JOIN ladders USING (alert_id)
