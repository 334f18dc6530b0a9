"""Reference SQL (DuckDB dialect) for feed preparation and simple reports, used by the tests."""

from payrisk.sources.history_sql import NORMALIZED_CTE

LABEL_FRAUD_SQL = """
SELECT c.transactionID, c.accountID, c.transactionAmountUSD,
       CASE WHEN f.transactionID IS NULL THEN 0 ELSE 1 END::INTEGER AS is_fraud
FROM card_txns c LEFT JOIN (SELECT DISTINCT transactionID FROM fraud_list) f USING (transactionID)
"""

FRAUD_COHORT_SQL = f"""
WITH labelled AS ({LABEL_FRAUD_SQL})
SELECT accountID, count(*)::BIGINT AS rows, sum(is_fraud)::BIGINT AS frauds
FROM labelled GROUP BY accountID HAVING sum(is_fraud) > 0 AND count(*) > 3
"""

ASSEMBLE_EVENT_TIME_SQL = """
SELECT transactionID, transactionDate, transactionTime,
       CASE WHEN transactionTime BETWEEN 0 AND 235959 THEN
         TRY_CAST(try_strptime(CAST(transactionDate AS VARCHAR) || lpad(CAST(transactionTime AS VARCHAR), 6, '0'),
                           '%Y%m%d%H%M%S') AS TIMESTAMP) END AS ts
FROM card_txns
"""

DECODE_CATEGORIES_SQL = """
SELECT transactionID,
  CASE transactionDeviceType WHEN 'P' THEN 'PC' WHEN 'M' THEN 'Mobile' WHEN 'C' THEN 'Console' WHEN 'O' THEN 'Other' ELSE 'Unknown' END AS device_type,
  CASE browserType WHEN 'I' THEN 'IE' WHEN 'C' THEN 'Chrome' WHEN 'F' THEN 'Firefox' WHEN 'O' THEN 'Other' ELSE 'Unknown' END AS browser_type,
  CASE paymentInstrumentType WHEN 'C' THEN 'CreditCard' WHEN 'D' THEN 'DebitCard' WHEN 'P' THEN 'PayPal' WHEN 'K' THEN 'Check'
       WHEN 'H' THEN 'Cash' WHEN 'O' THEN 'Other' ELSE 'Unknown' END AS payment_type,
  CASE cardType WHEN 'M' THEN 'Magnetic' WHEN 'C' THEN 'Chip' ELSE 'Unknown' END AS card_type
FROM card_txns
"""

REKEY_BY_CITY_SQL = """
SELECT Transaction_ID, Transaction_City,
       'IND_' || substr(replace(upper(Transaction_City), ' ', '_'), 1, 10) AS customer_id
FROM upi_txns
"""

TOP_FRAUD_SQL = """
SELECT 1::INTEGER AS rank, Transaction_ID, Customer_ID, amount, Transaction_City
FROM upi_txns WHERE fraud = 1 AND amount IS NOT NULL
ORDER BY amount DESC, Transaction_ID ASC LIMIT 1
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT is_fraud, count(*)::BIGINT AS rows FROM normalized WHERE is_fraud IS NOT NULL
GROUP BY is_fraud ORDER BY rows DESC, is_fraud
"""

MERCHANT_STATISTICS_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT merchant, count(*)::BIGINT AS rows, coalesce(sum(is_fraud), 0)::BIGINT AS frauds,
       CASE WHEN count(is_fraud) > 0 THEN sum(is_fraud)::DOUBLE / count(is_fraud) END AS fraud_rate,
       avg(amount) AS mean_amount, stddev_samp(amount) AS sd_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM normalized GROUP BY merchant
"""

_STRIP = "trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

CVV_SIGNAL_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT transaction_id, cvv_result,
       CASE upper({_STRIP.format(c='cvv_result')}) WHEN 'M' THEN 0.0 WHEN 'N' THEN 0.9 WHEN 'P' THEN 0.4
            WHEN 'S' THEN 0.7 WHEN 'U' THEN 0.3 ELSE 0.5 END AS cvv_risk
FROM normalized
"""

ACCOUNT_AGE_SIGNAL_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT transaction_id, account_age, 1.0 / (1.0 + exp((coalesce(account_age, 0) - 30.0) / 20.0)) AS age_risk
FROM normalized
"""

REJECTS_SIGNAL_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT transaction_id, recent_rejects,
       CASE WHEN coalesce(recent_rejects, 0) = 0 THEN 0.0 WHEN recent_rejects = 1 THEN 0.4 ELSE 0.8 END AS rejects_risk
FROM normalized
"""

RESOLVE_HOUR_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT transaction_id, coalesce(local_hour, hour(ts))::INTEGER AS hour,
       CASE WHEN local_hour IS NOT NULL THEN 'local' WHEN ts IS NOT NULL THEN 'timestamp' END AS hour_source
FROM normalized
"""
