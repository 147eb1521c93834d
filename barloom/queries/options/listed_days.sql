-- Every listed underlying on every trading date.
-- uses: trading_calendar
SELECT DISTINCT symbol AS underlying, date, week_anchor,
    symbol IN (SELECT symbol FROM universes WHERE universe = 'index') AS is_index,
    symbol IN (SELECT symbol FROM universes WHERE universe = 'index_mwf') AS is_mwf
FROM (
    SELECT symbol,
        unnest((SELECT list(DISTINCT struct_pack(date, week_anchor)) FROM trading_calendar), recursive := true)
    FROM universes
    WHERE universe = 'options'
)
