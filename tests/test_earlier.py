"""Scores from earlier rows only, against a literal self-join."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from payrisk.config import DEFAULT_CONFIG, SkewParams
from payrisk.plans import catalog, scoring_sql
from payrisk.plans.evaluation import evaluate_point_in_time, score_as_of

COLUMNS = ("transaction_id", "ts", "p_history_rows as history_rows", "behavioral_risk", "temporal_risk", "geo_risk", "device_risk", "action")


@pytest.mark.parametrize("folder, rows_per_split", [("sf0.001", 2_000_000), ("odd", 2_000_000), ("odd", 9)])
def test_scores_equal_a_self_join(spark, data_root, folder, rows_per_split):
    # Nine rows per split cut most customers' timelines into many chunks.
    tables = catalog.Tables(spark, str(data_root / folder))
    config = replace(DEFAULT_CONFIG, skew=SkewParams(rows_per_split=rows_per_split))
    found = score_as_of(tables.history(), tables.locations(), config).selectExpr(*COLUMNS).toPandas()
    assert_same_rows(found, duck(scoring_sql.EARLIER_SCORES_SQL, data_root / folder))


def test_months_equal_the_reference_and_ignore_the_future(spark, data_root):
    folder = data_root / "odd"
    found = catalog.evaluate_point_in_time(spark, str(folder)).toPandas()
    assert_same_rows(found, duck(scoring_sql.EVALUATE_POINT_IN_TIME_SQL, folder))
    tables = catalog.Tables(spark, str(folder))
    history = tables.history()
    swapped = history.where("ts < '2024-03-01'").withColumn("is_fraud", F.when(F.col("is_fraud").isin(0, 1), 1 - F.col("is_fraud")).otherwise(F.col("is_fraud")))
    early = evaluate_point_in_time(swapped, tables.locations()).orderBy("month").collect()
    whole = found.sort_values("month").to_dict("records")[: len(early)]
    assert [(r.month, r.evaluated, r.flagged, r.reviewed) for r in early] == [(r["month"], r["evaluated"], r["flagged"], r["reviewed"]) for r in whole]
