-- The best features of any strategy.
-- uses: feature_ranking
SELECT feature, list(strategy ORDER BY strategy) AS strategies FROM feature_ranking GROUP BY feature
