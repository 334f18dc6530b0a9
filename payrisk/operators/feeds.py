"""Raw payment feeds conformed to the canonical transaction columns.

Card feed: label with the fraud list (mark join), attach the latest account
snapshot, assemble the event time, decode the coded columns, fill nulls.
UPI feed: day-first 12-hour times, cut device ids and fixed constants.
Every step is a projection, a partial aggregation or an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk import schema as S
from payrisk.config import BROWSER_CODES, CARD_CODES, DEVICE_TYPE_CODES, PAYMENT_CODES
from payrisk.operators.as_of import latest_fact
from payrisk.operators.skew import stage

SNAPSHOT_ATTRIBUTES = (
    "accountCity", "accountState", "accountCountry", "accountAge", "isUserRegistered", "numPaymentRejects1dPerUser",
)


def label_fraud(card: DataFrame, fraud: DataFrame) -> DataFrame:
    """Every card row with is_fraud = 1 when its id is in the fraud list (repeats in the list add no rows)."""
    ids = fraud.select("transactionID").where(F.col("transactionID").isNotNull()).distinct().withColumn("_hit", F.lit(1))
    return card.join(ids, "transactionID", "left").withColumn(
        "is_fraud", F.coalesce(F.col("_hit"), F.lit(0)).cast("int")
    ).drop("_hit")


def latest_account_snapshot(accounts: DataFrame) -> DataFrame:
    """One row per account: the latest snapshot date and the six attributes of one row with that date."""
    order = F.struct(F.col("transactionDate").isNotNull(), F.col("transactionDate"))
    return (
        accounts.groupBy("accountID")
        .agg(
            F.max("transactionDate").alias("snapshot_date"),
            F.max_by(F.struct(*SNAPSHOT_ATTRIBUTES), order).alias("s"),
        )
        .select("accountID", "snapshot_date", *[F.col(f"s.{c}").alias(c) for c in SNAPSHOT_ATTRIBUTES])
    )


def enrich_with_accounts(labelled: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join of card rows to the latest snapshot of their account (which may postdate them).

    Snapshots are written first: Spark splits the rows of a very busy account over several tasks
    only where both sides of the join come straight from a shuffle.
    """
    return labelled.join(stage(latest.drop("snapshot_date"), "latest-accounts", spread=False), "accountID", "left")


def fraud_cohort(labelled: DataFrame, min_rows: int = 4) -> DataFrame:
    """Accounts with at least one fraud and at least `min_rows` rows (no legitimate row required)."""
    return (
        labelled.groupBy("accountID")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").cast("long").alias("frauds"))
        .where((F.col("frauds") > 0) & (F.col("rows") >= min_rows))
    )


def first_accounts(cohort: DataFrame, n: int) -> DataFrame:
    """The first n cohort accounts in ascending key order (a distributed top-n)."""
    return cohort.select("accountID").orderBy("accountID").limit(n)


def cohort_transactions(labelled: DataFrame, cohort: DataFrame, n: int = 20) -> DataFrame:
    """Every labelled row of the first n cohort accounts (n rows at most, broadcast)."""
    return labelled.join(F.broadcast(first_accounts(cohort, n)), "accountID", "left_semi")


def eight_digits(date: Column) -> Column:
    """Whether a number can be read as yyyyMMdd."""
    return date.between(10_000_000, 99_999_999)


def valid_date(date: Column) -> Column:
    """A yyyyMMdd integer as DATE; null for null and for dates that don't exist."""
    return F.to_date(assemble_event_time(date, F.lit(0)))


def assemble_event_time(date: Column, time: Column) -> Column:
    """yyyyMMdd and unpadded HHmmss integers as TIMESTAMP_NTZ; impossible dates or times give null."""
    d = date.cast("long")
    t = time.cast("long")
    valid_t = (t >= 0) & (t <= 235959) & (t % 100 < 60)
    return F.when(
        valid_t & eight_digits(d),
        F.try_make_timestamp_ntz(
            (d / 10000).cast("int"),
            ((d / 100) % 100).cast("int"),
            (d % 100).cast("int"),
            (t / 10000).cast("int"),
            ((t / 100) % 100).cast("int"),
            (t % 100).cast("int"),
        ),
    )


def _decode(c: Column, book) -> Column:
    table = F.create_map(*[F.lit(x) for kv in book.items() for x in kv])
    return F.coalesce(F.try_element_at(table, c), F.lit("Unknown"))


def account_at_transaction(labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every labelled card row with the attributes of its account known on its date.

    That is the snapshot with the latest date not after the transaction's; one of the same day counts, and of
    several with that date one is taken as a whole. Dates that are null or don't exist match nothing.
    Repeated rows stay; without a snapshot, `snapshot_date` and the attributes are null.
    """
    days = [F.unix_date(valid_date(F.col("transactionDate")))] * 2
    known = latest_fact(labelled, accounts.select("accountID", "transactionDate", *SNAPSHOT_ATTRIBUTES), *days, "accountID", 7)
    return known.select(*labelled.columns, F.col("fact.transactionDate").alias("snapshot_date"), *(f"fact.{c}" for c in SNAPSHOT_ATTRIBUTES))


def decode_categories(card: DataFrame) -> DataFrame:
    return card.withColumns(
        {
            "device_type": _decode(F.col("transactionDeviceType"), DEVICE_TYPE_CODES),
            "browser_type": _decode(F.col("browserType"), BROWSER_CODES),
            "payment_type": _decode(F.col("paymentInstrumentType"), PAYMENT_CODES),
            "card_type": _decode(F.col("cardType"), CARD_CODES),
        }
    )


def _text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _trunc_int(c: Column) -> Column:
    return F.coalesce(c.try_cast("int"), F.lit(0))


def conform_card_feed(enriched: DataFrame) -> DataFrame:
    """Labelled, enriched card rows as the 29 conformed columns with the feed's null fills."""
    e = decode_categories(enriched)
    txt = _text_or_empty
    cols = {
        "transaction_id": F.col("transactionID"),
        "customer_id": F.col("accountID"),
        "amount": F.col("transactionAmountUSD").cast("double"),
        "ts": assemble_event_time(F.col("transactionDate"), F.col("transactionTime")),
        "local_hour": F.col("localHour").try_cast("int"),
        "device_id": F.coalesce(F.col("transactionDeviceId"), F.lit("unknown")),
        "device_type": F.col("device_type"),
        "ip_address": txt("transactionIPaddress"),
        "ip_state": txt("ipState"),
        "ip_country": txt("ipCountryCode"),
        "is_proxy_ip": F.coalesce(F.col("isProxyIP"), F.lit("FALSE")),
        "browser_type": F.col("browser_type"),
        "payment_type": F.col("payment_type"),
        "card_type": F.col("card_type"),
        "cvv_result": txt("cvvVerifyResult"),
        "location": F.coalesce(F.col("shippingCity"), F.col("ipState"), F.lit("")),
        "shipping_country": txt("shippingCountry"),
        "billing_country": txt("paymentBillingCountryCode"),
        "merchant": F.coalesce(F.col("purchaseProductType"), F.lit("Unknown")),
        "transaction_type": txt("transactionType"),
        "transaction_method": txt("transactionMethod"),
        "digital_item_count": _trunc_int(F.col("digitalItemCount")),
        "physical_item_count": _trunc_int(F.col("physicalItemCount")),
        "account_city": txt("accountCity"),
        "account_country": txt("accountCountry"),
        "account_age": _trunc_int(F.col("accountAge")),
        "is_registered": F.coalesce(F.col("isUserRegistered"), F.lit("FALSE")),
        "recent_rejects": _trunc_int(F.col("numPaymentRejects1dPerUser")),
        "is_fraud": F.col("is_fraud").cast("int"),
    }
    return e.select(*[cols[n].cast(t).alias(n) for n, t in S.CONFORMED])


def prepare_card_feed(card: DataFrame, fraud: DataFrame, accounts: DataFrame, n_accounts: int = 20) -> DataFrame:
    """Label, restrict to the first n fraud-cohort accounts, enrich and conform; sorted by customer then time."""
    labelled = label_fraud(card, fraud)
    kept = cohort_transactions(labelled, fraud_cohort(labelled), n_accounts)
    enriched = enrich_with_accounts(kept, latest_account_snapshot(accounts))
    return conform_card_feed(enriched).orderBy(F.col("customer_id").asc(), F.col("ts").asc_nulls_last())


# ---------------------------------------------------------------- UPI feed

_UPI_DATE = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_UPI_TIME = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)$"


def upi_event_time(date: Column, time: Column) -> Column:
    """Day-first date and 12-hour time with AM/PM as TIMESTAMP_NTZ; anything else null."""
    h12 = F.regexp_extract(time, _UPI_TIME, 1).try_cast("int")
    pm = F.regexp_extract(time, _UPI_TIME, 4) == "PM"
    hour = (h12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    ok = date.rlike(_UPI_DATE) & time.rlike(_UPI_TIME) & (h12 >= 1) & (h12 <= 12) & (F.regexp_extract(time, _UPI_TIME, 3).try_cast("int") < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.regexp_extract(date, _UPI_DATE, 3).try_cast("int"),
            F.regexp_extract(date, _UPI_DATE, 2).try_cast("int"),
            F.regexp_extract(date, _UPI_DATE, 1).try_cast("int"),
            hour,
            F.regexp_extract(time, _UPI_TIME, 2).try_cast("int"),
            F.regexp_extract(time, _UPI_TIME, 3).try_cast("int"),
        ),
    )


UPI_SOURCE = "upi feed"
CARD_SOURCE = "card feed"


def conform_upi_feed(upi: DataFrame, keep: tuple = ()) -> DataFrame:
    """UPI rows as the 30 conformed columns (the card columns plus source), plus any `keep` columns."""
    ts = upi_event_time(F.col("Date"), F.col("Time"))
    days = F.col("Days_Since_Last_Transaction")
    cols = {
        "transaction_id": F.col("Transaction_ID"),
        "customer_id": F.col("Customer_ID"),
        "amount": F.col("amount").cast("double"),
        "ts": ts,
        "local_hour": F.hour(ts),
        "device_id": F.substring(F.col("Device_ID"), 1, 12),
        "device_type": F.col("Device_OS"),
        "ip_address": F.col("IP_Address"),
        "ip_state": F.col("Transaction_State"),
        "ip_country": F.lit("IN"),
        "is_proxy_ip": F.lit("FALSE"),
        "browser_type": F.lit(""),
        "payment_type": F.col("Payment_Gateway"),
        "card_type": F.lit("UPI"),
        "cvv_result": F.lit(""),
        "location": F.col("Transaction_City"),
        "shipping_country": F.lit("IN"),
        "billing_country": F.lit("IN"),
        "merchant": F.col("Merchant_Category"),
        "transaction_type": F.col("Transaction_Type"),
        "transaction_method": F.col("Transaction_Channel"),
        "digital_item_count": F.lit(0),
        "physical_item_count": F.lit(0),
        "account_city": F.col("Transaction_City"),
        "account_country": F.lit("IN"),
        "account_age": F.when(days.isNull(), F.lit(30)).otherwise(F.greatest(F.lit(1), days)),
        "is_registered": F.lit("TRUE"),
        "recent_rejects": F.lit(0),
        "is_fraud": F.col("fraud"),
    }
    out = [cols[n].cast(t).alias(n) for n, t in S.CONFORMED]
    return upi.select(*out, F.lit(UPI_SOURCE).alias("source"), *keep)


def rekey_by_city(city: Column) -> Column:
    """'IND_' + the first 10 characters of the upper-cased city with spaces as underscores."""
    return F.concat(F.lit("IND_"), F.substring(F.translate(F.upper(city), " ", "_"), 1, 10))


def unify_feeds(card_conformed: DataFrame, upi_conformed: DataFrame) -> DataFrame:
    """Both feeds in one canonical table with their source; nothing dropped or merged."""
    return card_conformed.withColumn("source", F.lit(CARD_SOURCE)).unionByName(upi_conformed)
