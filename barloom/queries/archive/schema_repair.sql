-- The damaged datasets under repaired headers.
-- uses: archive_lines
WITH repaired AS (
    SELECT * REPLACE ([
        CASE
            WHEN dataset = 'merged' THEN regexp_replace(name, '_x$', '')
            WHEN starts_with(name, 'one_') THEN 'three_' || name[5:]
            WHEN starts_with(name, 'three_') THEN 'one_' || name[7:]
            ELSE name
        END
        FOR name IN header
    ] AS header)
    FROM archive_lines
    WHERE dataset IN ('merged', 'swapped')
)
SELECT file_path, line, dataset, cutoff, cells[list_position(header, 'symbol')] AS symbol,
    numbers[list_position(header, 'alert_price')] AS alert_price,
    numbers[list_position(header, 'price_change_D')] AS price_change_D,
    numbers[list_position(header, 'return_vol_5D')] AS return_vol_5D,
    numbers[list_position(header, 'return_vol_10D')] AS return_vol_10D,
    numbers[list_position(header, 'one_max')] AS one_max,
    numbers[list_position(header, 'one_min')] AS one_min,
    numbers[list_position(header, 'one_pct')] AS one_pct,
    numbers[list_position(header, 'three_max')] AS three_max,
    numbers[list_position(header, 'three_min')] AS three_min,
    numbers[list_position(header, 'three_pct')] AS three_pct
FROM repaired
WHERE symbol <> ''
