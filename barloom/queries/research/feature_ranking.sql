-- Each strategy's 25 best features.
-- uses: composite_rank
WITH named AS (
    SELECT strategy, weighted_rank, unnest(regexp_extract_all(features, $$'[^']*'|"[^"]*"$$))[2:-2] AS feature
    FROM composite_rank JOIN (SELECT DISTINCT * FROM experiments) USING (run_id, strategy)
    WHERE regexp_full_match(features, $$\s*\[\s*('[^']*'|"[^"]*")(\s*,\s*('[^']*'|"[^"]*"))*\s*\]\s*$$)
)
SELECT strategy, feature,
    row_number() OVER (PARTITION BY strategy ORDER BY avg(weighted_rank), feature)::INT AS position,
    count(*) AS mentions, avg(weighted_rank) AS mean_rank
FROM named
GROUP BY strategy, feature
QUALIFY position <= 25
