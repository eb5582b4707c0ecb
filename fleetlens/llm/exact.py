"""Exact duplicates over a growing store of documents.

A stream keeps one small entry per distinct text in disk-backed state, for
good: the digest as key, how often the text came, which document stands for it
and where its content lies (file and row).  Texts themselves are never held in
state.  Equal digests are only a claim, so every repeated document is then
compared byte by byte with the content that its group's entry points to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import configure, new_run_dir, shared_dir
from fleetlens.sinks import is_dir
from fleetlens.streaming.common import run_available

MAX_BATCH_BYTES = 256 << 30
# A group with over one in so many of all rows, and over LEAST rows, is dealt out to several tasks.
SHARES = 100_000
LEAST = 200


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Documents with the place of each: its file and its row there."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"))


def count_texts(docs: DataFrame, id_col: str = "doc_id", text: str = "text", digest=sha256) -> DataFrame:
    """Groups of equal digests, as a stream over ``docs``: digest, n, keep (id, place), place.

    ``keep`` is the row with the greatest id, ``place`` the content to compare
    with.  Rows are combined where they are read, so a text with very many
    copies is a few rows to the task that holds its state.
    """
    return (_located(docs, id_col, text).groupBy(digest(F.col("text")).alias("digest"))
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "place")).alias("keep"), F.min("place").alias("place")))


def update_groups(spark: SparkSession, path: str, store: str, id_col: str = "doc_id", text: str = "text",
                  digest=sha256, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Take in what is new in the Parquet table at ``path`` and return the current groups.

    State and results live in ``store``.  A later call, or one after a stop,
    goes on where the last one ended and reads only new files.
    """
    reader = (spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", max_batch_bytes))
    if is_dir(spark, path):
        docs = reader.parquet(path)
    else:
        folder, name = path.rstrip("/").rsplit("/", 1)
        docs = reader.option("pathGlobFilter", name).parquet(folder)

    def keep_changes(groups: DataFrame, batch: int) -> None:
        # A batch that is run again after a stop replaces its own results.
        groups.write.mode("overwrite").parquet(f"{store}/groups/batch={batch}")
    run_available(count_texts(docs, id_col, text, digest).writeStream.outputMode("update").foreachBatch(keep_changes)
                  .option("checkpointLocation", f"{store}/state").trigger(availableNow=True).start())
    changes = spark.read.parquet(f"{store}/groups")
    return changes.groupBy("digest").agg(F.max_by(F.struct("n", "keep", "place"), "batch").alias("_g")).select("digest", "_g.*")


def find_copies(spark: SparkSession, path: str, store: str | None = None, id_col: str = "doc_id", text: str = "text",
                digest=sha256, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Every row of the Parquet table at ``path`` with the group of texts equal to its own.

    Returns (id, keep_id, group_size, kept, digest).  The row with the greatest
    id stays; of rows that share this id too, the last one stored.  A null text
    equals an empty one, and a null id counts as the smallest.  An empty table
    gives no rows; further columns are not read.
    """
    store = store or new_run_dir(configure(spark), "exact_copies")
    shared_dir(spark)
    groups = update_groups(spark, path, store, id_col, text, digest, max_batch_bytes).checkpoint()
    docs = _located(spark.read.parquet(path), id_col, text).withColumn("digest", digest(F.col("text")))
    checked = _compare(docs, groups).checkpoint()
    wrong = checked.filter("not same").select("digest").distinct()
    result = checked.select("id", "keep", "place", "n", "digest")
    if not wrong.isEmpty():                         # different texts with one digest: group those by the text itself
        docs = docs.join(wrong, "digest", "left_semi")
        own = docs.groupBy("text").agg(F.max(F.struct("id", "place")).alias("keep"), F.count(F.lit(1)).alias("n"))
        result = (result.join(wrong, "digest", "left_anti")
                  .unionByName(docs.join(own, "text").select("id", "keep", "place", "n", "digest")))
    return result.select("id", F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
                         F.struct("id", "place").eqNullSafe(F.col("keep")).alias("kept"), "digest")


def _compare(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents with their group's entry and whether their bytes are the same as its content.

    Large groups are dealt out by place; each part gets the content to compare with.
    """
    rows = groups.agg(F.sum("n")).first()[0] or 0
    part_rows = max(rows // SHARES, LEAST)
    parts = F.when(F.col("n") > part_rows, F.ceil(F.col("n") / part_rows)).otherwise(1).cast("int")
    groups = groups.select("digest", "n", "keep", F.col("place").alias("content"), parts.alias("parts"))
    # At most SHARES groups have several parts.
    large = groups.filter("parts > 1").select("digest", "parts", "content")
    every = F.sequence(F.lit(0), F.coalesce(F.col("parts") - 1, F.lit(0)))
    own = F.array(F.coalesce(F.pmod(F.xxhash64("place"), "parts"), F.lit(0)).cast("int"))
    dealt = (docs.join(F.broadcast(large), "digest", "left")
             .select(*docs.columns, F.explode(F.when(F.col("place") == F.col("content"), every).otherwise(own)).alias("part")))
    entries = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    content_first = Window.partitionBy("digest", "part").orderBy(F.col("place") != F.col("content"))
    return (dealt.join(entries, ["digest", "part"])
            .withColumn("same", F.first("text").over(content_first) == F.col("text"))
            .filter("part = 0 or place != content").select("id", "place", "digest", "n", "keep", "same"))
