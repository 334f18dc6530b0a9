"""The scoring stream hands each micro-batch to scoring as a stored table."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from payrisk.session import work_path
from payrisk.streaming import requests as stream_requests


def test_scoring_reads_parsed_requests(spark, monkeypatch):
    """With the parsing in every branch of the scoring plan, the plan outgrows Spark's driver."""
    # A request made up for the test.
    body = json.dumps({"transactionId": "t1", "customerId": "c1", "amount": 5.0, "timestamp": "2024-01-01T10:00:00"})
    landing, *paths = (work_path(spark, n) for n in ("landing", "scored", "audit", "quarantine", "ckpt"))
    spark.createDataFrame([(1, datetime(2024, 1, 1), "check", body)], stream_requests.REQUEST_SCHEMA).write.parquet(landing)
    plans, found = [], []

    def score(validated, index):
        plans.append(validated._jdf.queryExecution().analyzed().toString())
        found.extend(validated.select("transaction_id", "valid").collect())
        raise RuntimeError("seen")

    monkeypatch.setattr(stream_requests, "score_valid_requests", score)
    with pytest.raises(StreamingQueryException, match="seen"):
        stream_requests.start_scoring_stream(spark, landing, None, *paths).awaitTermination()
    assert found == [("t1", True)]
    assert "variant_get" not in plans[0]
