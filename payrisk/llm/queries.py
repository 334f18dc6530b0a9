"""The training-data jobs as functions of a session and a table folder.

Each reads whole tables from `<folder>/<table>.parquet`, runs its operator with production
settings and returns compact digests of the real output, one row per document, page, vector
or query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import chat
from payrisk.llm.alignment import align_tokens
from payrisk.llm.collocations import collocations
from payrisk.llm.language import identify_language
from payrisk.llm.mixing import mix
from payrisk.llm.near_vectors import near_duplicate_vectors
from payrisk.llm.neighbours import nearest_neighbours
from payrisk.llm.packing import pack, token_pieces
from payrisk.llm.quality import judge_quality
from payrisk.llm.repeated_passages import remove_repeated_passages
from payrisk.llm.simhash import near_duplicates
from payrisk.llm.token_counts import count_tokens
from payrisk.llm.url_rules import judge_addresses

#: (host, path, verdict) of the addresses that the crawl leaves out or keeps.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def default_piece_model() -> str:
    """Path of the sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document stands when its sources are interleaved by tempered weights."""
    return mix(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with its source as host and its language section as path.

    A good document is labelled as of quality and as not toxic.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    return judge_quality(docs, _table(spark, data_dir, "labels").select("doc_id", good.alias("good")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of at most 2048 tokens, with a checksum of their ids."""
    pieces = token_pieces(_table(spark, data_dir, "documents"), default_vocabulary(), 2048)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and a digest of the words left after repeated passages of 20 words are cut."""
    cleaned = remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), window=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted chats (conv_id, formatted, loss), all read back from the training text."""
    turns = chat.read_turns(F.col("formatted"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: chat.unescape(F.substr("formatted", s["start"] + 1, s["length"]))), "")
    return formatted.withColumn("turns", turns).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.95)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the address rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_addresses(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; the feed's `lang` is the declared one and the source the host."""
    docs = _table(spark, data_dir, "documents")
    return identify_language(docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, at two or fewer differing bits."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of every language."""
    return collocations(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"), default_piece_model(), limit=4096)


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens by the byte-level vocabulary correspond to those by the piece model."""
    return align_tokens(_table(spark, data_dir, "documents"), default_vocabulary(), default_piece_model())
