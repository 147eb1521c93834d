-- Symbols that one list has and another lacks.
SELECT DISTINCT a.universe, b.universe AS missing_from, a.symbol
FROM universes a JOIN (SELECT DISTINCT universe FROM universes) b ON b.universe <> a.universe
WHERE NOT EXISTS (SELECT 1 FROM universes u WHERE u.universe = b.universe AND u.symbol = a.symbol)
