-- True range, directional movement and trend strength.
-- uses: daily_bars
WITH reaches AS (
    SELECT *,
        h - lag(c) OVER w AS up,
        lag(c) OVER w - l AS down
    FROM daily_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), flags AS (
    SELECT *,
        coalesce(up > down AND up > 0, false) AS DMplus,
        coalesce(down > up AND down > 0, false) AS DMminus,
        DMplus::INT * up / nullif(h - l, 0) AS plus,
        DMminus::INT * down / nullif(h - l, 0) AS minus
    FROM reaches
), sides AS (
    SELECT *,
        CASE WHEN count(plus) OVER w14 = 14 THEN avg(plus) OVER w14 END AS DIplus,
        CASE WHEN count(minus) OVER w14 = 14 THEN avg(minus) OVER w14 END AS DIminus,
        abs(DIplus / nullif(DIminus, 0)) AS DX
    FROM flags
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w14 AS (w ROWS 13 PRECEDING)
), strength AS (
    SELECT *,
        CASE WHEN count(100 * DX) OVER w14 = 14 THEN avg(100 * DX) OVER w14 END AS adx
    FROM sides
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w14 AS (w ROWS 13 PRECEDING)
)
SELECT symbol, date,
    h - l AS High_Low, abs(up) AS High_Close, abs(down) AS Low_Close, greatest(h - l, abs(up), abs(down)) AS TR,
    h - l AS H_L, up AS H_PrevClose, down AS PrevClose_L, DMplus, DMminus, DIplus, DIminus, DX, adx
FROM strength
