"""Reference SQL (DuckDB dialect) for joins with what was known at a time."""

_DAY = "CASE WHEN {c} BETWEEN 10000000 AND 99999999 THEN try_strptime({c}::VARCHAR, '%Y%m%d') END"

#: The date of the snapshot that each card transaction gets; which of several snapshots of a date is open.
ACCOUNT_AT_TRANSACTION_SQL = f"""
WITH snapshots AS (SELECT DISTINCT accountID, transactionDate AS snapshot_date FROM account_snapshots WHERE {_DAY.format(c='transactionDate')} IS NOT NULL)
SELECT c.transactionID, c.accountID, c.transactionDate,
       (c.transactionID IN (SELECT transactionID FROM fraud_list WHERE transactionID IS NOT NULL))::INTEGER AS is_fraud,
       (SELECT max(s.snapshot_date) FROM snapshots s WHERE s.accountID = c.accountID AND s.snapshot_date <= c.transactionDate
          AND {_DAY.format(c='c.transactionDate')} IS NOT NULL) AS snapshot_date
FROM card_txns c
"""
