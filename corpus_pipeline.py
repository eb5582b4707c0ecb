"""From raw documents to token ids: five stages, each on all that the one before kept.

Every stage takes the session, the documents and the folder of the other
tables, and returns a DataFrame that is stored before the next stage starts.
All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontaminate, pieces, quality, secrets, simhash
from fleetlens.session import configure, new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; a document without words fails them."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1 and coalesce(toxic, 0) = 0")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    failed = (quality.judge_quality(keyed, trusted).filter(~F.col("kept"))
              .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    return docs.join(failed, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")),
                     "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Rows are told apart by id and text, so different texts under one id, or
    without any, stay.  Of repeated rows one stays.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    marked = docs.withColumn("_row", row)
    first = (simhash.near_duplicates(marked.select("_row", "text"), "_row").filter("_row = component_id")
             .select("_row").distinct())
    return marked.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    leaks = decontaminate.leaked_items("text", spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.filter(F.size(leaks) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    dictionary = secrets.common_words(docs)
    forest = secrets.train_forest(secrets.example_findings(docs), dictionary)
    return secrets.redact_secrets(docs, secrets.find_secrets(docs, forest, dictionary))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    encode, decode = pieces.piece_functions(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return (docs.withColumn("ids", encode("text"))
            .withColumns({"n_tokens": F.size("ids").cast("long"),
                          "decodes": decode("ids") == F.coalesce("text", F.lit(""))}))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is kept in the shared folder."""
    docs = configure(spark).read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
