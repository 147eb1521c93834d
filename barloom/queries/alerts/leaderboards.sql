-- Hourly top-50 lists.
-- uses: partial_day_bar, volume_pace
WITH entries AS (
    SELECT cutoff, symbol, 'gainers' AS board, close_diff AS measure, -1 AS direction FROM partial_day_bar
    UNION ALL SELECT cutoff, symbol, 'losers', close_diff, 1 FROM partial_day_bar
    UNION ALL SELECT cutoff, symbol, 'most_actives', v, -1 FROM partial_day_bar
    UNION ALL SELECT cutoff, symbol, 'vdiff_gain', v_diff_pct, -1 FROM volume_pace
    UNION ALL SELECT cutoff, symbol, 'vdiff_loss', v_diff_pct, 1 FROM volume_pace
)
SELECT cutoff, board,
    row_number() OVER (PARTITION BY cutoff, board ORDER BY direction * measure, symbol)::INT AS position,
    symbol, measure
FROM entries
WHERE measure IS NOT NULL
QUALIFY position <= 50
