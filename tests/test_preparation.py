"""The preparation jobs log what they did at each stage."""

from __future__ import annotations

import logging

from payrisk.operators import feeds
from payrisk.plans import catalog, preparation


def test_jobs_report_their_stages(spark, data_root, caplog):
    folder = str(data_root / "sf0.001")
    with caplog.at_level(logging.INFO, logger="payrisk.plans.preparation"):
        rows = catalog.prepare_card_history(spark, folder).count()
        stages = [r.getMessage() for r in caplog.records]
        caplog.clear()
        shown = catalog.curate_showcase_history(spark, folder).where("is_showcase").count()
    assert [name for name in ("raw_card", "fraud_list", "labelled_card", "card_history") if not any(name in m for m in stages)] == []
    assert any("card_history" in m and f": {rows}," in m for m in stages)
    assert len(caplog.records) == shown > 0


def test_each_feed_is_written_from_its_own_rows(spark, capsys):
    """Both at once would be sorted by source first, with all rows of a task in memory."""
    card, upi = (spark.range(n).selectExpr("id AS transaction_id") for n in (2, 3))
    parts = preparation.by_source(feeds.unify_feeds(card, upi.selectExpr("*", f"'{feeds.UPI_SOURCE}' AS source")))
    assert {source: rows.count() for source, rows in parts.items()} == {feeds.CARD_SOURCE: 2, feeds.UPI_SOURCE: 3}
    for rows in parts.values():
        rows.explain()
    assert "Union" not in capsys.readouterr().out
