-- The bars of all accepted vendor pages.
-- uses: judged_pages
WITH elements AS (
    SELECT symbol, response_id, unnest(results) AS bar, generate_subscripts(results, 1) AS place
    FROM (SELECT *, json_extract(if(reason IS NULL, body, NULL), '$.results[*]') AS results FROM judged_pages)
), numbers AS (
    SELECT symbol, response_id, place,
        if(json_type(bar, '$.t') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(bar ->> '$.t' AS DOUBLE), NULL) AS t,
        if(json_type(bar, '$.o') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(bar ->> '$.o' AS DOUBLE), NULL) AS o,
        if(json_type(bar, '$.h') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(bar ->> '$.h' AS DOUBLE), NULL) AS h,
        if(json_type(bar, '$.l') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(bar ->> '$.l' AS DOUBLE), NULL) AS l,
        if(json_type(bar, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(bar ->> '$.c' AS DOUBLE), NULL) AS c,
        if(json_type(bar, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(bar ->> '$.v' AS DOUBLE), NULL) AS v,
        if(json_type(bar, '$.vw') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(bar ->> '$.vw' AS DOUBLE), NULL) AS vw,
        if(json_type(bar, '$.n') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(bar ->> '$.n' AS DOUBLE), NULL) AS n
    FROM elements
), standing AS (
    SELECT * REPLACE (t::BIGINT AS t, if(n = floor(n), try_cast(n AS BIGINT), NULL) AS n)
    FROM numbers
    WHERE t = floor(t) AND t BETWEEN 0 AND 253402300799999
    QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY response_id DESC, place DESC) = 1
)
SELECT symbol, t, epoch_ms(t) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS ts,
    o, h, l, c, v, vw, n, response_id
FROM standing
