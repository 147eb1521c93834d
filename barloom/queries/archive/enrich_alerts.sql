-- Archived alert lists with their first feature line.
-- uses: snapshot_scan, union_snapshots
SELECT a.dataset AS alert_type, desk, cutoff, symbol, f.* EXCLUDE (desk, cutoff, symbol, position)
FROM snapshot_scan a JOIN union_snapshots f USING (desk, cutoff, symbol)
WHERE a.dataset IN ('gainers', 'losers')
QUALIFY row_number() OVER (PARTITION BY a.dataset, desk, cutoff, symbol ORDER BY position) = 1
