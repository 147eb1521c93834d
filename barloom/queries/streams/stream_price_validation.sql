-- The price check's status per slot.
-- uses: price_validation
SELECT cutoff, count(*) FILTER (validation = 'PASS') AS passed, count(*) FILTER (validation = 'FAIL') AS failed,
    count(*) FILTER (validation_price IS NULL) AS unpriced, failed = 0 AS slot_ok
FROM price_validation
GROUP BY cutoff
