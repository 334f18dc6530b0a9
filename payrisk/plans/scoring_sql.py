"""Reference SQL (DuckDB dialect) for the scoring plan, written the literal way.

Each history row is joined to every other row of its customer (the
self-join the Spark plan avoids), and every statistic is recomputed from the
pairs.  Tests compare the Spark plan with these queries on small tables.
"""

from payrisk.sources.history_sql import NORMALIZED_CTE

_STRIP = "trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _present(c: str) -> str:
    s = _STRIP.format(c=c)
    return f"CASE WHEN {c} IS NOT NULL AND {s} <> '' AND lower({s}) <> 'unknown' THEN {c} END"


def _sig(x: str) -> str:
    return f"(1.0 / (1.0 + exp(-({x}))))"


def _r4(x: str) -> str:
    return f"(floor(({x}) * 10000.0 + 0.5) / 10000.0)"


def _hav(lat1, lon1, lat2, lon2) -> str:
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2.0 * 6371.0 * asin(least(1.0, sqrt({a}))))"


def _mean_present(parts: list[str]) -> str:
    num = " + ".join(f"coalesce({p}, 0.0)" for p in parts)
    den = " + ".join(f"(CASE WHEN {p} IS NULL THEN 0 ELSE 1 END)" for p in parts)
    return f"(CASE WHEN ({den}) > 0 THEN ({num}) / ({den}) END)"


def _country(c: str) -> str:
    s = f"upper({_STRIP.format(c=c)})"
    return f"CASE WHEN {s} IS NOT NULL AND {s} NOT IN ('', 'UNKNOWN') THEN {s} END"


#: Which rows are the history of a scored one.
_HISTORY = "h.customer_id = t.customer_id AND h.transaction_id <> t.transaction_id"

SIGNALS_CTE = f"""
{NORMALIZED_CTE},
t AS (
  SELECT row_number() OVER () AS rid, n.*, coalesce(n.local_hour, hour(n.ts)) AS hour,
         {_present('n.device_id')} AS own_dev, {_present('n.browser_type')} AS own_br,
         {_present('n.device_type')} AS own_dt, g.lat AS own_lat, g.lon AS own_lon
  FROM normalized n LEFT JOIN geo_locations g ON g.location = n.location
),
h AS (
  SELECT n.customer_id, n.transaction_id, n.amount, n.local_hour, n.ts, g.lat, g.lon, n.location,
         {_present('n.device_id')} AS dev, {_present('n.browser_type')} AS br, {_present('n.device_type')} AS dt
  FROM normalized n LEFT JOIN geo_locations g ON g.location = n.location
  WHERE n.customer_id IS NOT NULL
),
pairs AS (
  SELECT t.rid, h.* FROM t JOIN h ON {_HISTORY}
),
amt AS (
  SELECT rid, count(*) AS history_rows, count(amount) AS m, avg(amount) AS mean_amount,
         CASE WHEN min(amount) = max(amount) THEN 0.0 ELSE stddev_samp(amount) END AS sd_amount,
         min(amount) AS min_amount, max(amount) AS max_amount, count(local_hour) AS n_local
  FROM pairs GROUP BY rid
),
hours AS (
  SELECT p.rid, CASE WHEN a.n_local > 0 THEN p.local_hour ELSE hour(p.ts) END AS hh
  FROM pairs p JOIN amt a USING (rid)
),
hstats AS (
  SELECT h2.rid, count(h2.hh) AS hour_rows, avg(h2.hh) AS mean_hour,
         count(h2.hh) FILTER (WHERE h2.hh = t.hour) AS same_hour
  FROM hours h2 JOIN t USING (rid) GROUP BY h2.rid
),
dcount AS (SELECT rid, dev, count(*) AS c FROM pairs WHERE dev IS NOT NULL GROUP BY rid, dev),
dstats AS (
  SELECT d.rid, sum(d.c) AS dn, sum(d.c * log2(d.c)) AS ds, coalesce(sum(d.c) FILTER (WHERE d.dev = t.own_dev), 0) AS dsame
  FROM dcount d JOIN t USING (rid) GROUP BY d.rid
),
bstats AS (
  SELECT p.rid, count(p.br) AS nb, count(p.br) FILTER (WHERE p.br = t.own_br) AS bsame,
         count(p.dt) AS ndt, count(p.dt) FILTER (WHERE p.dt = t.own_dt) AS dtsame,
         min({_hav('t.own_lat', 't.own_lon', 'p.lat', 'p.lon')}) FILTER (WHERE p.lat IS NOT NULL) AS km_all
  FROM pairs p JOIN t USING (rid) GROUP BY p.rid
),
prev AS (
  SELECT rid, transaction_id AS prev_id, ts AS prev_ts, lat AS prev_lat, lon AS prev_lon FROM (
    SELECT p.rid, p.transaction_id, p.ts, p.lat, p.lon,
           row_number() OVER (PARTITION BY p.rid ORDER BY p.ts DESC, p.transaction_id DESC) AS k
    FROM pairs p JOIN t USING (rid)
    WHERE p.ts IS NOT NULL AND p.lat IS NOT NULL
      AND (p.ts < t.ts OR (p.ts = t.ts AND p.transaction_id < t.transaction_id))
  ) WHERE k = 1
),
sig AS (
  SELECT t.*,
    coalesce(a.history_rows, 0) AS history_rows, coalesce(a.m, 0) AS m, a.mean_amount, a.sd_amount,
    a.min_amount, a.max_amount,
    coalesce(hs.hour_rows, 0) AS hour_rows, hs.mean_hour, coalesce(hs.same_hour, 0) AS same_hour,
    coalesce(ds.dn, 0) AS dn, coalesce(ds.ds, 0.0) AS ds, coalesce(ds.dsame, 0) AS dsame,
    coalesce(bs.nb, 0) AS nb, coalesce(bs.bsame, 0) AS bsame, coalesce(bs.ndt, 0) AS ndt,
    coalesce(bs.dtsame, 0) AS dtsame,
    CASE WHEN t.own_lat IS NOT NULL THEN bs.km_all END AS km,
    CASE WHEN t.own_lat IS NOT NULL AND t.ts IS NOT NULL THEN pv.prev_id END AS previous_transaction_id,
    CASE WHEN t.own_lat IS NOT NULL AND t.ts IS NOT NULL AND pv.prev_id IS NOT NULL THEN
      {_hav('t.own_lat', 't.own_lon', 'pv.prev_lat', 'pv.prev_lon')}
      / (greatest(60.0, epoch_us(t.ts - pv.prev_ts) / 1e6) / 3600.0) END AS kmh
  FROM t LEFT JOIN amt a USING (rid) LEFT JOIN hstats hs USING (rid) LEFT JOIN dstats ds USING (rid)
         LEFT JOIN bstats bs USING (rid) LEFT JOIN prev pv USING (rid)
),
b AS (
  SELECT *,
    CASE WHEN m = 0 THEN 0.0 WHEN m = 1 THEN NULL WHEN sd_amount = 0 THEN 0.0
         ELSE (amount - mean_amount) / sd_amount END AS z_raw,
    CASE WHEN m = 0 THEN 0.5 WHEN m = 1 THEN NULL WHEN sd_amount = 0 THEN {_sig('-1.5')}
         ELSE {_sig('abs((amount - mean_amount) / sd_amount) - 1.5')} END AS amount_risk_raw,
    CASE upper({_STRIP.format(c='cvv_result')}) WHEN 'M' THEN 0.0 WHEN 'N' THEN 0.9 WHEN 'P' THEN 0.4
         WHEN 'S' THEN 0.7 WHEN 'U' THEN 0.3 ELSE 0.5 END AS cvv_risk,
    1.0 / (1.0 + exp((coalesce(account_age, 0) - 30.0) / 20.0)) AS age_risk,
    CASE WHEN coalesce(recent_rejects, 0) = 0 THEN 0.0 WHEN recent_rejects = 1 THEN 0.4 ELSE 0.8 END AS rejects_risk,
    CASE WHEN hour IS NOT NULL AND mean_hour IS NOT NULL THEN least(abs(hour - mean_hour), 24 - abs(hour - mean_hour)) END AS distance,
    CASE WHEN hour IS NOT NULL AND hour_rows > 0 THEN same_hour::DOUBLE / hour_rows END AS frequency,
    CASE WHEN km IS NOT NULL THEN {_sig('(km - 500.0) / 200.0')} END AS distance_risk,
    CASE WHEN kmh IS NOT NULL THEN {_sig('(kmh - 900.0) / 100.0')} END AS travel_risk,
    list_filter([{_country('ip_country')}, {_country('shipping_country')}, {_country('billing_country')},
                 {_country('account_country')}], lambda x: x IS NOT NULL) AS countries,
    CASE WHEN own_dev IS NOT NULL AND dn > 0 THEN log2(dn) - ds / dn END AS entropy_bits,
    CASE WHEN own_dev IS NOT NULL AND dn > 0 THEN (CASE WHEN dsame > 0 THEN 0.0 ELSE 1.0 / (1.0 + greatest(0.0, log2(dn) - ds / dn)) END) END AS novelty_risk,
    CASE WHEN own_dev IS NOT NULL AND dn > 0 THEN 1.0 - dsame::DOUBLE / dn END AS device_rarity_risk,
    CASE WHEN is_proxy_ip THEN 1.0 WHEN NOT is_proxy_ip THEN 0.0 END AS proxy_risk,
    CASE WHEN own_br IS NOT NULL AND nb > 0 THEN (CASE WHEN bsame > 0 THEN 0.0 ELSE 1.0 END) END AS browser_risk,
    CASE WHEN own_dt IS NOT NULL AND ndt > 0 THEN (CASE WHEN dtsame > 0 THEN 0.0 ELSE 1.0 END) END AS device_type_risk
  FROM sig
),
c AS (
  SELECT *,
    {_r4('z_raw')} AS z, {_r4('amount_risk_raw')} AS amount_risk,
    1.0 - exp(-0.3 * distance) AS deviation_risk,
    1.0 - frequency AS rarity_risk,
    len(countries) AS present, len(list_distinct(countries)) AS distinct_countries,
    CASE WHEN len(countries) >= 2 THEN (len(list_distinct(countries)) - 1)::DOUBLE / (len(countries) - 1) END AS mismatch_risk
  FROM b
),
d AS (
  SELECT *,
    {_r4(_mean_present(['amount_risk', 'cvv_risk', 'age_risk', 'rejects_risk']))} AS behavioral_risk,
    CASE WHEN hour IS NOT NULL AND hour_rows > 0 THEN {_r4('0.6 * deviation_risk + 0.4 * rarity_risk')} ELSE 0.3 END AS temporal_risk,
    coalesce({_r4(_mean_present(['distance_risk', 'travel_risk', 'mismatch_risk']))}, 0.5) AS geo_risk,
    coalesce({_r4(_mean_present(['novelty_risk', 'device_rarity_risk', 'proxy_risk', 'browser_risk', 'device_type_risk']))}, 0.5) AS device_risk
  FROM c
),
e AS (
  SELECT *,
    CASE WHEN behavioral_risk IS NULL THEN NULL WHEN behavioral_risk < 0.33 THEN 'Low' WHEN behavioral_risk < 0.66 THEN 'Medium' ELSE 'High' END AS behavioral_label,
    CASE WHEN temporal_risk IS NULL THEN NULL WHEN temporal_risk < 0.33 THEN 'Low' WHEN temporal_risk < 0.66 THEN 'Medium' ELSE 'High' END AS temporal_label,
    CASE WHEN geo_risk IS NULL THEN NULL WHEN geo_risk < 0.33 THEN 'Low' WHEN geo_risk < 0.66 THEN 'Medium' ELSE 'High' END AS geo_label,
    CASE WHEN device_risk IS NULL THEN NULL WHEN device_risk < 0.33 THEN 'Low' WHEN device_risk < 0.66 THEN 'Medium' ELSE 'High' END AS device_label,
    (((0.3::DOUBLE * coalesce(behavioral_risk, 0.5) + 0.2::DOUBLE * coalesce(temporal_risk, 0.5))
      + 0.25::DOUBLE * coalesce(geo_risk, 0.5)) + 0.25::DOUBLE * coalesce(device_risk, 0.5)) / 1.0 AS composite_raw
  FROM d
),
scored AS (
  SELECT *,
    CASE WHEN 'High' IN (behavioral_label, temporal_label, geo_label, device_label) THEN 'HIGH_RISK'
         WHEN 'Medium' IN (behavioral_label, temporal_label, geo_label, device_label) THEN 'MID_RISK' ELSE 'LOW_RISK' END AS decision,
    CASE WHEN 'High' IN (behavioral_label, temporal_label, geo_label, device_label) THEN 'BLOCK'
         WHEN 'Medium' IN (behavioral_label, temporal_label, geo_label, device_label) THEN 'REVIEW' ELSE 'ALLOW' END AS action,
    {_r4('composite_raw')} AS composite_risk,
    floor(least(97.0, 100.0 * composite_raw))::INTEGER AS risk_score,
    least(96, floor(least(97.0, 100.0 * composite_raw))::INTEGER + 5) AS confidence
  FROM e
)
"""

SCORE_TRANSACTIONS_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, customer_id, behavioral_risk, temporal_risk, geo_risk, device_risk,
       behavioral_label, temporal_label, geo_label, device_label, decision, action,
       composite_risk, risk_score, confidence,
       CASE action WHEN 'BLOCK' THEN 'FLAGGED' WHEN 'ALLOW' THEN 'CLEAR' ELSE 'REVIEW' END AS status
FROM scored
"""

AMOUNT_PROFILE_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, customer_id, history_rows::BIGINT AS history_rows, mean_amount,
       CASE WHEN m >= 2 THEN sd_amount END AS sd_amount, min_amount, max_amount
FROM scored
"""

AMOUNT_ANOMALY_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, z, amount_risk FROM scored"

BEHAVIORAL_RISK_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, amount_risk, cvv_risk, age_risk, rejects_risk, behavioral_risk FROM scored
"""

HOUR_DEVIATION_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, hour, mean_hour, distance, 1.0 - exp(-0.3 * distance) AS deviation_risk FROM scored
"""

HOUR_RARITY_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, frequency, rarity_risk FROM scored"

TEMPORAL_RISK_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, temporal_risk FROM scored"

LOCATION_DISTANCE_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, km, distance_risk FROM scored"

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, CASE WHEN kmh IS NOT NULL THEN previous_transaction_id END AS previous_transaction_id,
       kmh, travel_risk FROM scored
"""

COUNTRY_MISMATCH_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, present::INTEGER AS present, distinct_countries::INTEGER AS distinct_countries, mismatch_risk FROM scored
"""

GEO_RISK_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, distance_risk, travel_risk, mismatch_risk, geo_risk FROM scored"

DEVICE_NOVELTY_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, entropy_bits, novelty_risk FROM scored"

DEVICE_RARITY_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, CASE WHEN own_dev IS NOT NULL THEN dn::BIGINT END AS device_rows,
       CASE WHEN own_dev IS NOT NULL THEN dsame::BIGINT END AS same_device_rows, device_rarity_risk AS rarity_risk
FROM scored
"""

PROXY_SIGNAL_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, is_proxy_ip, proxy_risk FROM scored"

BROWSER_CONSISTENCY_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, browser_type, browser_risk FROM scored"

DEVICE_TYPE_CONSISTENCY_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, device_type, device_type_risk FROM scored"

DEVICE_RISK_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, device_risk FROM scored"

LABEL_RISKS_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, behavioral_label, temporal_label, geo_label, device_label FROM scored
"""

DECIDE_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, decision, action,
       CASE action WHEN 'BLOCK' THEN 'Fallback: at least one agent flagged High risk.'
                   WHEN 'REVIEW' THEN 'Fallback: at least one agent flagged Medium risk.'
                   ELSE 'Fallback: no agent flagged elevated risk.' END AS reasoning
FROM scored
"""

COMPOSITE_RISK_SQL = f"WITH {SIGNALS_CTE} SELECT transaction_id, composite_risk FROM scored"

RISK_SUMMARY_SQL = f"""
WITH {SIGNALS_CTE}
SELECT transaction_id, composite_risk, risk_score, confidence,
       CASE action WHEN 'BLOCK' THEN 'FLAGGED' WHEN 'ALLOW' THEN 'CLEAR' ELSE 'REVIEW' END AS status,
       CASE action WHEN 'BLOCK' THEN 'Fraud Detected' WHEN 'ALLOW' THEN 'Transaction Cleared'
                   ELSE 'Manual Review Recommended' END AS verdict
FROM scored
"""

EVALUATE_POINT_IN_TIME_SQL = f"""
WITH {SIGNALS_CTE.replace(_HISTORY, _HISTORY + " AND h.ts < t.ts")},
months AS (
  SELECT date_trunc('month', ts)::DATE AS month, count(*) AS evaluated, count(*) FILTER (is_fraud = 1) AS frauds,
         count(*) FILTER (action = 'BLOCK') AS flagged, count(*) FILTER (action = 'REVIEW') AS reviewed,
         count(*) FILTER (action = 'BLOCK' AND is_fraud = 1) AS true_blocks
  FROM scored WHERE ts IS NOT NULL AND is_fraud IN (0, 1) GROUP BY ALL
)
SELECT *, true_blocks / nullif(flagged, 0) AS precision, true_blocks / nullif(frauds, 0) AS recall, reviewed / evaluated AS review_rate,
       coalesce(true_blocks / nullif(flagged, 0) >= 0.85 AND true_blocks / nullif(frauds, 0) >= 0.75, false) AS meets_target
FROM months
"""

EARLIER_SCORES_SQL = f"""
WITH {SIGNALS_CTE.replace(_HISTORY, _HISTORY + " AND h.ts < t.ts")}
SELECT transaction_id, ts, history_rows::BIGINT AS history_rows, behavioral_risk, temporal_risk, geo_risk, device_risk, action
FROM scored WHERE ts IS NOT NULL
"""
