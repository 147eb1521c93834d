-- The rejected vendor pages.
-- uses: judged_pages
SELECT response_id, symbol, http_status, reason,
    symbol NOT IN (SELECT symbol FROM judged_pages WHERE reason IS NULL) AS symbol_lost
FROM judged_pages
WHERE reason IS NOT NULL
