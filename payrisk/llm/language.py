"""Language identification by Bayesian fusion of text, declared language, address and host evidence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import number_rows, save
from payrisk.llm.words import text_groups

#: Number of buckets that byte trigrams are hashed to.
BUCKETS = 1 << 15
#: Country suffixes that speak for a language.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl", "uk": "en", "us": "en"}


def declared_in_markup(html: Column) -> Column:
    """The language that a page's <html lang> declares, lower-cased and without region; null if none."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))


def suffix_language(url: Column) -> Column:
    """The language that an address's country suffix speaks for; null if none."""
    suffix = F.lower(F.regexp_extract(url, r"://[^/?#]*\.([A-Za-z]{2})(?::\d+)?(?:[/?#]|$)", 1))
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair]), suffix)


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every byte trigram of letters and the space between words, A-Z lower-cased."""
    joined = np.frombuffer(b"\n" + b"\n".join(t.lower() for t in texts) + b"\n\n", np.uint8)
    letter = ((joined >= 97) & (joined <= 122)) | (joined >= 128)
    codes = np.where(letter, joined, 32).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x01000193) + codes[1:-1]) * np.uint32(0x01000193) + codes[2:]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    told = letter[1:-1]
    return owner[told], (mixed[told] * np.uint32(2654435761)) >> np.uint32(17)


class TextModel:
    """Log-likelihoods of byte trigrams by language, with a uniform model for text in none of them."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        smooth = counts + 0.5
        self.languages = languages
        self.logs = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)

    def scores(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Trigrams of each text, and its posterior for each language under even priors and last for none.

        Neighbouring trigrams overlap, so a text counts as a third of its trigrams, and as
        100 at most, which keeps the other evidence from being drowned.
        """
        owner, buckets = _trigrams(texts)
        sizes = np.bincount(owner, minlength=len(texts))
        sums = np.stack([np.bincount(owner, self.logs[buckets, k], minlength=len(texts)) for k in range(len(self.languages))], axis=1)
        sums = np.concatenate([sums, -np.log(BUCKETS) * sizes[:, None]], axis=1)
        mean = sums / np.maximum(sizes, 1)[:, None] * np.minimum(sizes / 3, 100)[:, None]
        odds = np.exp(mean - mean.max(axis=1, keepdims=True))
        return sizes, odds / odds.sum(axis=1, keepdims=True)


def train_text_model(docs: DataFrame, sample_rows: int = 5_000, least_rows: int = 20) -> TextModel:
    """Trigram counts by `declared` language, over about `sample_rows` documents of each or all if it has fewer.

    The documents are chosen by a hash of doc_id and text, and equal ones count once. A
    language's share of the table doesn't matter: left out are only those with fewer than
    `least_rows` documents that hold letters.
    """
    told = docs.where("declared is not null and text is not null").select("declared", "text", F.xxhash64("doc_id", "text").alias("mark"))
    sizes = save(told.select("declared", "mark").distinct().groupBy("declared").agg(F.count(F.lit(1)).alias("size")), "declared-languages")
    most = sizes.agg(F.max("size")).first()[0] or 0
    place = F.shiftrightunsigned("mark", 11) / float(1 << 53)  # evenly spread from 0 to 1
    chosen = told.join(F.broadcast(sizes.where(F.col("size") >= min(least_rows, most))), "declared").where(place * F.col("size") < sample_rows)
    sample = chosen.dropDuplicates(["declared", "mark"]).select("declared", F.col("text").cast("binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared = np.array(batch.column(0).to_pylist(), object)
            for first, texts in text_groups(batch.column(1)):
                owner, buckets = _trigrams(texts)
                lettered = np.bincount(owner, minlength=len(texts)) > 0
                for language in sorted(set(declared[first : first + len(texts)])):
                    own = declared[first : first + len(texts)] == language
                    found = np.bincount(buckets[own[owner]], minlength=BUCKETS)
                    used = np.flatnonzero(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * (len(used) + 1)), pa.array([*used, -1], pa.int32()), pa.array([*found[used], int((own & lettered).sum())], pa.int64())],
                        names=["language", "bucket", "times"],
                    )

    counts = sample.mapInArrow(count, "language string, bucket int, times long").groupBy("language", "bucket").agg(F.sum("times").alias("times")).toArrow().to_pandas()
    rows = counts[counts.bucket < 0].set_index("language").times
    languages = sorted(rows[rows >= max(1, min(least_rows, rows.max()))].index) if len(rows) else []
    table = np.zeros((len(languages), BUCKETS))
    used = counts[(counts.bucket >= 0) & counts.language.isin(languages)]
    table[used.language.map({language: k for k, language in enumerate(languages)}).to_numpy(int), used.bucket] = used.times
    return TextModel(languages, table)


def identify_language(
    docs: DataFrame, sample_rows: int = 5_000, declared_trust: float = 0.9, suffix_trust: float = 0.6, host_weight: float = 20.0, least_probability: float = 0.5,
) -> DataFrame:
    """(doc_id, language, probability) per document; language null where the text is rejected.

    `docs` has doc_id and text, and may have `declared` (language given by markup or feed),
    `suffix` (language the address suffix speaks for) and `host`. The posterior multiplies
      - the text's likelihood under each language's trigram model,
      - the declared language, right with probability `declared_trust`,
      - the suffix language, right with probability `suffix_trust`,
      - the host's prior: its other texts' mean posterior, shrunk towards the mean over all
        texts as if that had been seen in `host_weight` of them.
    A text is rejected if no language reaches `least_probability` against the others and
    against uniform noise, or if it has no letters, as null and empty texts have none. Absent
    or null evidence and unknown languages say nothing. The models are trained on rows that
    declare a language, about `sample_rows` of each; without any, all are rejected. Repeated rows are judged each; other
    columns are ignored; an empty table gives an empty result.
    """
    evidence = docs.select("doc_id", "text", *(F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host")))
    model = train_text_model(evidence, sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts_of = [f"text_{k}" for k in range(len(model.languages))]
    names = ["doc_id", "declared", "suffix", "host", "letters", *texts_of, "noise"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                letters, found = shared.value.scores(texts)
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([part.column(0), *part.columns[2:], pa.array(letters), *(pa.array(column) for column in found.T)], names=names)

    types = "doc_id long, declared string, suffix string, host string, letters long, " + ", ".join(f"{c} double" for c in [*texts_of, "noise"])
    scored = save(evidence.withColumn("text", F.col("text").cast("binary")).mapInArrow(score, types), "language-scores")
    if not model.languages:
        return scored.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))

    told = scored.where("letters > 0")
    overall = told.agg(*(F.avg(c).alias(c) for c in texts_of)).first()
    hosts = told.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("seen"), *(F.sum(c).alias(f"host_{c}") for c in texts_of))
    joined = scored.join(save(hosts, "language-hosts"), "host", "left")
    for source in ("declared", "suffix"):
        joined = joined.withColumn(source, F.when(F.col(source).isin(model.languages), F.col(source)))
    odds = []
    for language, column in zip(model.languages, texts_of):
        shrunk = (F.col(f"host_{column}") - F.col(column) + host_weight * (overall[column] or 0.0)) / (F.col("seen") - 1 + host_weight)
        value = F.col(column) * F.greatest(F.coalesce(shrunk, F.lit(overall[column] or 0.0)), F.lit(1e-6))
        for source, trust in (("declared", declared_trust), ("suffix", suffix_trust)):
            wrong = (1 - trust) / max(1, len(model.languages) - 1)
            value *= F.when(F.col(source) == language, trust).when(F.col(source).isNotNull(), wrong).otherwise(1 / len(model.languages))
        odds.append(value)
    noise = F.col("noise") / (len(model.languages) + 1) / len(model.languages) ** 2
    best = F.array_max(F.array(*[F.struct(o.alias("odds"), F.lit(language).alias("language")) for o, language in zip(odds, model.languages)]))
    judged = joined.select("doc_id", "letters", best.alias("best"), (sum(odds[1:], odds[0]) + noise).alias("total"))
    probability = F.when(F.col("letters") > 0, F.coalesce(F.try_divide("best.odds", "total"), F.lit(0.0))).otherwise(0.0)
    return judged.select("doc_id", F.when(probability >= least_probability, F.col("best.language")).alias("language"), probability.alias("probability"))


def keep_identified(docs: DataFrame, **settings) -> DataFrame:
    """The rows whose language is told, each by its own text; the feed's `lang` and `source` serve as declared language and host."""
    numbered, row = number_rows(docs)
    known = numbered.select(F.col(row).alias("doc_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    rejected = save(identify_language(known, **settings).where("language is null").select(F.col("doc_id").alias(row)), "no-language")
    return numbered.join(rejected, row, "left_anti").select(docs.columns)
