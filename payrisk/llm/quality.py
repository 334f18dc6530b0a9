"""Document quality by a text classifier and hierarchical empirical Bayes over hosts and paths."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import save

_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_DIGITS = b"0123456789"


def features(text: bytes) -> set[bytes]:
    """The distinct lower-cased words of a text, without outer marks and as written, and its shape in coarse steps.

    Shape features begin with a space, which no word does.
    """
    words = text.lower().split()
    found = set(words)
    distinct = len(found)
    found.update([w.strip(_MARKS) for w in found])
    found.discard(b"")
    size = max(1, len(text))
    lines = [line for line in text.split(b"\n") if line]
    shares = {
        "marks": 1 - len(text.translate(None, _MARKS)) / size,
        "digits": 1 - len(text.translate(None, _DIGITS)) / size,
        "repeated lines": 1 - len(set(lines)) / max(1, len(lines)),
        "distinct words": distinct / max(1, len(words)),
        "stuttered words": sum(map(eq, words, words[1:])) / max(1, len(words)),
    }
    found.update(f" {name} {int(10 * share)}".encode() for name, share in shares.items())
    found.add(f" words {len(words).bit_length()}".encode())
    return found


def fit_logistic(found: np.ndarray, good: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression with an L2 penalty, the intercept last, by accelerated gradient descent."""
    rows = np.concatenate([found, np.ones((len(found), 1), found.dtype)], axis=1)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    direction = np.ones_like(weights)
    for _ in range(20):  # power iteration: the largest curvature bounds the step
        direction = rows.T @ (rows @ direction)
        curvature = np.linalg.norm(direction)
        direction /= curvature
    for step in range(steps):
        slope = rows.T @ (1 / (1 + np.exp(-rows @ ahead)) - good) / len(rows) + penalty * ahead
        new = ahead - slope / (0.25 * curvature / len(rows) + penalty)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def train_weights(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, most_features: int = 1_024) -> tuple[float, dict[bytes, float]]:
    """(intercept, weight by feature) of a logistic regression on at most `sample_rows` labelled documents.

    `labels` has doc_id and good (0 or 1). The sample is chosen by a hash of doc_id. Of all
    features the `most_features` take part whose rates differ most surely between the
    classes, by z-score, three at least. So the driver gets sample_rows * most_features bits.
    """
    chosen = labels.where("good is not null").groupBy("doc_id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = save(docs.select("doc_id", F.col("text").cast("binary")).where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "good"), "quality-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
                found = [b"  rows", *features(text.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array([int(good)] * len(found), pa.int64())], names=["feature", "good"])

    counts = save(
        sample.mapInArrow(count, "feature binary, good long").groupBy("feature").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")),
        "quality-features",
    )
    rows = counts.where(F.col("feature") == F.lit(b"  rows")).first()
    if rows is None or not rows.good or not rows.bad:
        return 0.0, {}
    good, bad = (F.col("good") + 0.5) / (rows.good + 1), (F.col("bad") + 0.5) / (rows.bad + 1)
    pooled = (F.col("good") + F.col("bad") + 1) / (rows.good + rows.bad + 2)
    z = F.abs(good - bad) / F.sqrt(pooled * F.greatest(1 - pooled, F.lit(1e-3)) * (1 / rows.good + 1 / rows.bad))
    told = counts.where(F.col("feature") != F.lit(b"  rows")).select("feature", z.alias("z")).where("z >= 3").orderBy(F.desc("z"), "feature").limit(most_features)
    place = {bytes(r.feature): k for k, r in enumerate(told.collect())}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((batch.num_rows, len(place)), bool)
            for row, text in zip(bits, batch.column(0)):
                row[[place[f] for f in features(text.as_py()) if f in place]] = True
            yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary()), batch.column(1)], names=["bits", "good"])

    marked = sample.mapInArrow(mark, "bits binary, good int").toArrow()
    packed = np.frombuffer(b"".join(marked["bits"].to_pylist()), np.uint8).reshape(marked.num_rows, -1)
    weights = fit_logistic(np.unpackbits(packed, axis=1, count=len(place)).astype(np.float32), marked["good"].to_numpy().astype(np.float32))
    return float(weights[-1]), {f: float(weights[k]) for f, k in place.items()}


def _logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _shrunk(rows: DataFrame, keys: list[str], above: str, name: str) -> DataFrame:
    """`rows` with `name`: the mean text score of the other rows with the same keys, shrunk towards `above`.

    The weight of `above` is that of as many rows as the scores' variance within groups is
    larger than between groups (method of moments), so sparse groups lean on it and noisy
    levels count for little.
    """
    groups = rows.groupBy(*keys).agg(F.count("score").alias("n"), F.sum("score").alias("total"), F.var_pop("score").alias("within"))
    groups = save(groups, "quality-groups")
    spread = groups.where("n > 1").agg(
        (F.sum(F.col("n") * F.col("within")) / F.sum(F.col("n") - 1)).alias("within"),
        F.var_samp(F.col("total") / F.col("n")).alias("means"), F.avg(1 / F.col("n")).alias("inverse"),
    ).first()
    within = spread.within or 0.0
    between = max((spread.means or 0.0) - within * (spread.inverse or 0.0), 1e-6)
    prior = max(1.0, within / between)
    same = [F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in keys]
    joined = rows.join(groups.select(*(F.col(k).alias(f"group_{k}") for k in keys), "n", "total"), same)
    mean = (F.col("total") - F.col("score") + prior * F.col(above)) / (F.col("n") - 1 + prior)
    return joined.select(*rows.columns, mean.alias(name))


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, least_probability: float = 0.5) -> DataFrame:
    """(doc_id, text_score, host_score, path_score, probability, keep) per document.

    `docs` has doc_id, text, host and path. `text_score` is the probability of a good text by
    its features alone. `host_score` is the mean of the host's other documents, shrunk towards
    the mean of all; `path_score` that of the same host and path, shrunk towards the host's.
    The `probability` moves the text's log-odds by those of the path against the overall mean.
    Documents from `least_probability` on are kept.

    A null text counts as empty. Null hosts and paths are groups of their own. Without labels
    of both classes every text scores 0.5. Repeated rows are judged each; other columns are
    ignored; an empty table gives an empty result.
    """
    intercept, weights = train_weights(docs, labels, sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            odds = np.array([intercept + sum(known[f] for f in features(t.as_py() or b"") if f in known) for t in batch.column(1)])
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(scores, pa.float64())], names=["doc_id", "host", "path", "score"])

    rows = docs.select("doc_id", F.col("text").cast("binary"), F.col("host").cast("string"), F.col("path").cast("string"))
    rows = save(rows.mapInArrow(score, "doc_id long, host string, path string, score double"), "quality-scores")
    overall = rows.agg(F.avg("score")).first()[0] or 0.5
    hosts = _shrunk(rows.withColumn("overall", F.lit(overall)), ["host"], "overall", "host_score")
    paths = _shrunk(hosts, ["host", "path"], "host_score", "path_score")
    odds = _logit(F.col("score")) + _logit(F.col("path_score")) - _logit(F.col("overall"))
    probability = 1 / (1 + F.exp(-odds))
    return paths.select("doc_id", F.col("score").alias("text_score"), "host_score", "path_score", probability.alias("probability"), (probability >= least_probability).alias("keep"))
