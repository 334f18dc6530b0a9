"""Intermediate tables of the training-data jobs, kept in the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import work_path

#: Folders that `save` has made in this process, by the table that it returned.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def save(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs the running stage, not the whole job.
    The JVM is then asked to collect garbage, so that Spark's cleaner can delete the
    shuffle files of the finished steps while later steps run.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    saved = spark.read.parquet(path)
    _made[saved] = path
    return saved


def discard(saved: DataFrame) -> None:
    """Delete the files of a table that `save` returned, once nothing will read it any more."""
    context = saved.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_made.pop(saved))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def unused(name: str, columns: list[str]) -> str:
    """`name`, with underscores added until no column has it (Spark ignores case)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number for every row, and that column's name.

    That is the doc_id where it tells all rows apart. Otherwise rows are counted, and saved with their numbers.
    """
    row = unused("row_number", docs.columns)
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(row, F.col("doc_id").cast("long")), row
    return save(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row
