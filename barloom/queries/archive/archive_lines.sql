-- The lines of the archive's files that have as many cells as their header.
WITH files AS (
    SELECT file_path, split(file_path, '/') AS parts,
        split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
        try_strptime(array_to_string(parts[3:5], '-') || ' ' || parts[6][1:2], '%Y-%m-%d %H')
            + if(ends_with(file_path, '-30.csv'), 30, 0) * INTERVAL 1 MINUTE AS cutoff
    FROM snapshot_files
    WHERE regexp_full_match(file_path, '[^/]+/[^/]+/\d{4}/\d\d/\d\d/\d\d(-30)?\.csv')
), lines AS (
    SELECT file_path, generate_subscripts(lines[2:], 1)::INT AS line, parts[1] AS dataset, parts[2] AS desk, cutoff,
        split(lines[1], ',') AS header, split(unnest(lines[2:]), ',') AS cells
    FROM files
    WHERE cutoff IS NOT NULL
)
SELECT *,
    [
        if(regexp_full_match(x, '[0-9eE.+-]+') AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL)
        FOR x IN cells
    ] AS numbers
FROM lines
WHERE len(cells) = len(header)
