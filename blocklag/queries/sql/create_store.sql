WITH valid_txs AS (FROM txs WHERE kind IS NULL OR list_contains({{kinds}}, kind)),
valid_txouts AS (FROM txouts WHERE kind IS NULL OR list_contains({{kinds}}, kind)),
profiles (table_name, column_name, counts) AS (
    SELECT 'txs', * FROM (UNPIVOT (SELECT {{column_counts}} FROM valid_txs) ON COLUMNS(*))
    UNION ALL SELECT 'tx_features', * FROM (UNPIVOT (SELECT {{column_counts}} FROM tx_features) ON COLUMNS(*))
    UNION ALL SELECT 'txouts', * FROM (UNPIVOT (SELECT {{column_counts}} FROM valid_txouts) ON COLUMNS(*))
    UNION ALL SELECT 'blocks', * FROM (UNPIVOT (SELECT {{column_counts}} FROM blocks) ON COLUMNS(*))
    UNION ALL SELECT 'relations', * FROM (UNPIVOT (SELECT {{column_counts}} FROM relations) ON COLUMNS(*))
)
SELECT table_name, column_name, counts[1] AS row_count, counts[2] AS null_count, counts[3] AS distinct_count
FROM profiles
