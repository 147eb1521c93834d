-- The archive as one typed table.
-- uses: archive_lines
SELECT file_path, line, dataset, desk, cutoff, cells[list_position(header, 'symbol')] AS symbol,
    numbers[list_position(header, 'alert_price')] AS alert_price,
    numbers[list_position(header, 'price_change_D')] AS price_change_D,
    numbers[list_position(header, 'return_vol_5D')] AS return_vol_5D,
    numbers[list_position(header, 'return_vol_10D')] AS return_vol_10D,
    numbers[list_position(header, 'range_volatility')] AS range_volatility,
    numbers[list_position(header, 'volume_14_56MA_diff')] AS volume_14_56MA_diff,
    numbers[list_position(header, 'volume_cycle_z_scores')] AS volume_cycle_z_scores,
    numbers[list_position(header, 'price_change_absolute_H')] AS price_change_absolute_H,
    numbers[list_position(header, 'return_vol_8H')] AS return_vol_8H,
    numbers[list_position(header, 'rsi')] AS rsi,
    numbers[list_position(header, 'H-L')] AS H_L,
    CASE lower(cells[list_position(header, 'DMplus')]) WHEN 'true' THEN true WHEN 'false' THEN false END AS DMplus,
    numbers[list_position(header, 'one_max')] AS one_max,
    numbers[list_position(header, 'one_min')] AS one_min,
    numbers[list_position(header, 'one_pct')] AS one_pct,
    numbers[list_position(header, 'three_max')] AS three_max,
    numbers[list_position(header, 'three_min')] AS three_min,
    numbers[list_position(header, 'three_pct')] AS three_pct
FROM archive_lines
WHERE symbol <> ''
