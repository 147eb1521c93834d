-- The returns of each alert's out-of-the-money contracts, by a range join.
-- uses: logged_alerts, otm_contracts
WITH wanted AS (
    SELECT DISTINCT alert_id, contract, list_position(contracts, contract) AS position, a.symbol, strategy, cutoff, date,
        [date + k::INT FOR k IN range(1, 8) IF isodow(date + k::INT) <= 5] AS weekdays
    FROM (SELECT alert_id, contracts, unnest(contracts) AS contract FROM otm_contracts)
    JOIN logged_alerts a USING (alert_id)
), standing AS (
    SELECT *, epoch_ms(t) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS ts
    FROM option_bars
    WHERE least(o, h, l, c) > 0 AND v >= 0
        AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND isfinite(v)
    QUALIFY row_number() OVER (PARTITION BY underlying, contract, t ORDER BY bar_id DESC) = 1
), paths AS (
    SELECT alert_id, w.contract, min(ts) AS entry_ts, arg_min(o, ts) AS entry_price,
        max(h) FILTER (ts::DATE <= weekdays[1]) / entry_price - 1 AS one_max,
        min(l) FILTER (ts::DATE <= weekdays[1]) / entry_price - 1 AS one_min,
        arg_max(c, ts) FILTER (ts::DATE <= weekdays[1]) / entry_price - 1 AS one_pct,
        max(h) / entry_price - 1 AS three_max,
        min(l) / entry_price - 1 AS three_min,
        arg_max(c, ts) / entry_price - 1 AS three_pct
    FROM wanted w JOIN standing b ON underlying = symbol AND b.contract = 'O:' || w.contract
    WHERE v > 0 AND isodow(ts) <= 5 AND ts >= cutoff
        AND ts::DATE <= least(weekdays[3], strptime('20' || w.contract[-15:-10], '%Y%m%d')::DATE)
    GROUP BY alert_id, w.contract, date
    HAVING entry_ts::DATE = date
)
SELECT alert_id, contract, position, symbol, strategy, cutoff, paths.* EXCLUDE (alert_id, contract)
FROM wanted LEFT JOIN paths USING (alert_id, contract)
