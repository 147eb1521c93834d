-- A summary of each strategy's ten best runs.
-- uses: composite_rank
WITH best AS (
    SELECT * FROM composite_rank QUALIFY row_number() OVER (PARTITION BY strategy ORDER BY weighted_rank, run_id) <= 10
)
SELECT strategy, list(run_id ORDER BY weighted_rank, run_id) AS run_ids,
    avg(num_features) AS mean_num_features,
    avg(median_gross_accuracy) AS mean_median_gross_accuracy,
    avg(median_tp) AS mean_median_tp,
    avg(tp_avg) AS mean_tp_avg,
    avg(gross_accuracy) AS mean_gross_accuracy
FROM best JOIN (SELECT DISTINCT * FROM experiments) USING (run_id, strategy)
GROUP BY strategy
