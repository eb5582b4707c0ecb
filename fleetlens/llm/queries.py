"""Each operator applied to its whole table, with production parameters.

Every function takes the session and the folder of the tables and returns one
row per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    chat, decontaminate, exact, langid, lm, periods, pieces, prefixes, quality, repeats, secrets, simhash, urls,
)
from fleetlens.session import configure


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash of 3-word shingles at up to 3 bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape counts and quality verdict of every document, trusting those labelled as good and not as toxic."""
    trusted = _table(spark, data_dir, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0")
    return quality.judge_quality(_table(spark, data_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def piece_round_trip(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's sentence-piece ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode, decode = pieces.piece_functions(spark, model_file)
    return (_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    pieces.ids_sha256("ids").alias("ids_sha256"), F.sha2(decode("ids"), 256).alias("decoded_sha256")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    A third of the documents, by checksum of the id, is held out from learning.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    identify = langid.language_function(docs, langid.learn_languages(docs.filter(~held_out)))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), identify("text").alias("_l"))
            .select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), "_l.score", "_l.accepted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def conversation_digests(turns: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """What every formatted conversation holds, read back from its token ids and loss mask."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return chat.conversation_digests(turns, chat.share_template(turns.sparkSession, ranks_file))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance and where it ends."""
    leaks = decontaminate.leaked_items("text", _table(spark, data_dir, "benchmark"))
    return _table(spark, data_dir, "documents").select("doc_id", F.explode(leaks).alias("_l")).select("doc_id", "_l.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret found in a document: its shape, digest and probability, never the secret itself."""
    docs = _table(spark, data_dir, "documents")
    dictionary = secrets.common_words(docs)
    forest = secrets.train_forest(secrets.example_findings(docs), dictionary)
    return secrets.find_secrets(docs, forest, dictionary).select(
        "doc_id", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "before", "probability")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return lm.document_scores(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", "log_likelihood", F.expr("log_likelihood / nullif(n_tokens, 0)").alias("per_token"))


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that earlier documents have are removed."""
    docs = _table(spark, data_dir, "documents")
    return repeats.cut_spans(docs, repeats.repeated_passages(docs)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that have the same text; that with the greatest id stays."""
    return exact.find_copies(configure(spark), f"{data_dir}/documents.parquet").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared or single opening of conversations: who has it, how it branches and what sharing it saves."""
    return prefixes.prefix_trie(prefixes.conversation_paths(turns, conversations))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all runs and of the rest."""
    runs = F.col("_p.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (docs.select("doc_id", periods.periodic_runs("text").alias("_p")).withColumn("_l", longest)
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), (-F.col("_l.start")).alias("start"),
                    F.col("_l.length").alias("length"), (-F.col("_l.period")).alias("period"),
                    F.expr("1000 * _l.length div -_l.period").alias("exponent_milli"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
                    F.sha2("_p.collapsed", 256).alias("collapsed_sha256")))
