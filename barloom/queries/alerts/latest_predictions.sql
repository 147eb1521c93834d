-- Every strategy's newest batch of scores.
SELECT strategy, symbol, cutoff, alert_id, hosted_score
FROM alert_log
QUALIFY cutoff = max(cutoff) OVER (PARTITION BY strategy)
    AND row_number() OVER (PARTITION BY strategy, symbol, cutoff ORDER BY alert_id DESC) = 1
