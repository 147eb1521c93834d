-- Each run's ranks within its strategy.
SELECT run_id, strategy,
    row_number() OVER (PARTITION BY strategy ORDER BY median_gross_accuracy DESC, run_id) AS gross_acc_median_rank,
    row_number() OVER (PARTITION BY strategy ORDER BY median_tp DESC, run_id) AS median_tp_rank,
    row_number() OVER (PARTITION BY strategy ORDER BY tp_avg DESC, run_id) AS tp_avg_rank,
    row_number() OVER (PARTITION BY strategy ORDER BY gross_accuracy DESC, run_id) AS gross_acc_rank,
    (gross_acc_median_rank + median_tp_rank + tp_avg_rank + gross_acc_rank) / 4 AS weighted_rank
FROM (SELECT DISTINCT * FROM experiments)
WHERE isfinite(median_gross_accuracy) AND isfinite(median_tp) AND isfinite(tp_avg) AND isfinite(gross_accuracy)
