-- The standing bars with the landed ones merged in.
-- uses: bars_ingest
WITH old AS (
    SELECT symbol, t, arg_max(struct_pack(o, h, l, c, v, vw, n), bar_id) AS was
    FROM bars
    WHERE least(o, h, l, c) > 0 AND v >= 0
        AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND isfinite(v)
    GROUP BY symbol, t
), new AS (
    SELECT symbol, t, struct_pack(o, h, l, c, v, vw, n) AS comes
    FROM bars_ingest
    WHERE least(o, h, l, c) > 0 AND v >= 0
        AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND isfinite(v)
)
SELECT symbol, t, unnest(coalesce(comes, was)),
    CASE WHEN was IS NULL THEN 'inserted' WHEN coalesce(comes, was) IS DISTINCT FROM was THEN 'updated'
        ELSE 'unchanged' END AS action
FROM old FULL JOIN new USING (symbol, t)
