"""Reference statements for DuckDB: look-backs as plain self-joins."""

from payrisk.sources.history_sql import NORMALIZE_TRANSACTIONS_SQL

_PAIRS = f"""
WITH h AS MATERIALIZED (SELECT row_number() OVER () AS row, * FROM ({NORMALIZE_TRANSACTIONS_SQL})),
pairs AS (
    SELECT a.row, b.amount, a.ts - b.ts AS gap
    FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.transaction_id IS DISTINCT FROM b.transaction_id
        AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 7 DAY
)"""

SPENDING_VELOCITY_SQL = f"""{_PAIRS},
sums AS (
    SELECT row,
        count(*) FILTER (gap <= INTERVAL 1 HOUR) AS count_1h, sum(amount) FILTER (gap <= INTERVAL 1 HOUR) AS amount_1h,
        count(*) FILTER (gap <= INTERVAL 24 HOUR) AS count_24h, sum(amount) FILTER (gap <= INTERVAL 24 HOUR) AS amount_24h
    FROM pairs GROUP BY row
)
SELECT transaction_id,
    CASE WHEN known THEN coalesce(count_1h, 0) END AS count_1h, CASE WHEN known THEN coalesce(amount_1h, 0.0) END AS amount_1h,
    CASE WHEN known THEN coalesce(count_24h, 0) END AS count_24h, CASE WHEN known THEN coalesce(amount_24h, 0.0) END AS amount_24h
FROM (SELECT *, ts IS NOT NULL AND customer_id IS NOT NULL AS known FROM h LEFT JOIN sums USING (row))
"""

ROLLING_AMOUNT_AVERAGE_SQL = f"""{_PAIRS},
means AS (SELECT row, count(amount) AS n, avg(amount) AS mean FROM pairs GROUP BY row)
SELECT transaction_id, coalesce(n, 0) AS rolling_rows, mean AS rolling_mean, CASE WHEN mean <> 0 THEN h.amount / mean END AS amount_ratio
FROM h LEFT JOIN means USING (row)
"""
