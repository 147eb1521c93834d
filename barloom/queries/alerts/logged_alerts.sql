-- Each logged alert once.
SELECT DISTINCT *, cutoff::DATE AS date FROM alert_log
