-- How often each archived column is filled, by month.
-- uses: snapshot_scan
SELECT year, month, column_name, row_count, non_null
FROM (
    UNPIVOT (
        SELECT year(cutoff)::INT AS year, month(cutoff)::INT AS month, count(*) AS row_count,
            count(COLUMNS(* EXCLUDE (file_path, line, dataset, desk, cutoff, symbol)))
        FROM snapshot_scan
        WHERE dataset = 'trend'
        GROUP BY 1, 2
    )
    ON COLUMNS(* EXCLUDE (year, month, row_count)) INTO NAME column_name VALUE non_null
)
