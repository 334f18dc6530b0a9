"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table. It is written as Parquet and read
again as the next stage's documents, so a lost executor costs work of the running stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.language import keep_identified
from payrisk.llm.mixing import in_mixed_order
from payrisk.llm.packing import pack, token_pieces
from payrisk.llm.queries import default_vocabulary
from payrisk.llm.repeated_passages import remove_repeated_passages
from payrisk.llm.simhash import keep_first_of_group
from payrisk.llm.storage import save


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; the others go."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id."""
    return keep_first_of_group(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 20 words that an earlier one has; those with nothing left go."""
    cleaned = remove_repeated_passages(docs, window=20).where("n_removed = 0 or n_removed < n_words")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their `mixed_slot` in an order that interleaves the sources by tempered weights."""
    return in_mixed_order(docs, "mixed_slot")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in a sequence of at most 2048 tokens.

    Sequences are numbered in mixed order, so training by sequence_id sees the sources by their weights.
    """
    return pack(token_pieces(docs, default_vocabulary(), 2048, order="mixed_slot"), 2048, order="mixed_slot")


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
