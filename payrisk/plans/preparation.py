"""Preparation jobs: card history, unified feeds and the curated showcase table, written to storage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk import schema as S
from payrisk.operators import curate, feeds, reports
from payrisk.sources.history import read_transactions, write_transactions

log = logging.getLogger(__name__)


def prepare_card_history(card: DataFrame, fraud: DataFrame, accounts: DataFrame, out_path: str, n_accounts: int = 20) -> DataFrame:
    """Label, enrich, pick the cohort, conform; write one CSV table with a header; return it read back.

    Row, fraud and account counts per stage are logged.
    """
    prepared = feeds.prepare_card_feed(card, fraud, accounts, n_accounts)
    write_transactions(prepared, out_path, fmt="csv")
    spark = card.sparkSession
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in S.CONFORMED)
    back = read_transactions(spark, out_path, schema)
    for counts in stage_report(card, fraud, back).collect():
        log.info("%s", counts.asDict())
    return back.orderBy(F.col("customer_id").asc(), F.col("ts").asc_nulls_last())


def stage_report(card: DataFrame, fraud: DataFrame, prepared: DataFrame) -> DataFrame:
    """Row, fraud and account counts of the inputs, the labelled rows and the prepared history."""
    labelled = feeds.label_fraud(card, fraud)
    return (
        reports.stage_counts("raw_card", card, None, "accountID", None)
        .unionByName(reports.stage_counts("fraud_list", fraud, None, None, None))
        .unionByName(reports.stage_counts("labelled_card", labelled, "is_fraud", "accountID", None))
        .unionByName(reports.stage_counts("card_history", prepared, "is_fraud", "customer_id", None))
    )


def unify_feeds(card: DataFrame, fraud: DataFrame, accounts: DataFrame, upi: DataFrame, out_path: str) -> DataFrame:
    """Both feeds conformed and unioned; written to one folder per source and read back."""
    enriched = feeds.enrich_with_accounts(feeds.label_fraud(card, fraud), feeds.latest_account_snapshot(accounts))
    unified = feeds.unify_feeds(feeds.conform_card_feed(enriched), feeds.conform_upi_feed(upi))
    for source, rows in by_source(unified).items():
        rows.write.mode("overwrite").parquet(f"{out_path}/source={source}")
    return card.sparkSession.read.parquet(out_path)


def by_source(unified: DataFrame) -> dict[str, DataFrame]:
    """The rows of each feed without their source.

    Every feed is planned and written on its own: to write both by source at once, a task would first sort
    all its rows by source, however many they are.
    """
    return {source: unified.where(F.col("source") == source).drop("source") for source in (feeds.CARD_SOURCE, feeds.UPI_SOURCE)}


def curate_showcase_history(upi: DataFrame, card: DataFrame, fraud: DataFrame, accounts: DataFrame, out_path: str) -> DataFrame:
    """Pick five showcase transactions and their background; write all 31 columns as CSV with a header."""
    card_history = feeds.prepare_card_feed(card, fraud, accounts, 20)
    curated = curate.build_curated(upi, card_history)
    out = curated.select(*[F.col(n).cast("string" if n in ("is_proxy_ip", "is_registered") else t) for n, t in S.CANONICAL])
    write_transactions(out, out_path, fmt="csv")
    spark = upi.sparkSession
    schema = ", ".join(
        f"{n} {'string' if n in ('is_proxy_ip', 'is_registered') else t.simpleString()}" for n, t in S.CANONICAL
    )
    back = read_transactions(spark, out_path, schema)
    for row in curate.list_showcase(back).select("transaction_id", "customer_id", "amount", "is_fraud").collect():
        log.info("showcase %s", row.asDict())
    return back
