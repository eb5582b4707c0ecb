"""Quality rules: shape counts of a text and its likeness to trusted texts.

Two kinds of rule decide on each document.  Base rules look at the document
alone: too few words, or too many words inside repeated passages.  The other
rule compares it with the corpus: a multinomial over hashed n-grams is
counted once on documents labelled as good and once on all documents, and the
mean log-likelihood ratio per n-gram tells whether the text reads like the
trusted ones.  Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# N-grams (single tokens and pairs) are hashed into so many buckets; the counts
# of all buckets are one small table whatever the corpus.
BUCKETS = 1 << 16
# Share of each multinomial that is spread evenly over the buckets, so that a
# bucket never counted on one side gives a finite ratio.
EVEN_SHARE = 0.1
# Trusted documents are counted up to this number, taken in hash order of
# their ids; the list of ids is sent to every executor.
MAX_TRUSTED = 20_000
# Mean log-likelihood ratio per n-gram from which a document passes.
MIN_RATIO = -0.5


def words(text) -> Column:
    """Words of a text: runs of anything but ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def _repeated_words(w: Column, hashes: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more.

    ``hashes`` are those of the windows.  Equal ones stand together once
    sorted; the words that their windows cover are counted in text order.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(by_hash: Column) -> Column:
        same = F.transform(by_hash, lambda x, k: F.when(
            (x["h"] == F.get(by_hash, k - 1)["h"]) | (x["h"] == F.get(by_hash, k + 1)["h"]), x["i"]))
        return F.sort_array(F.filter(same, lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-9).alias("last")),
                           lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"),
                                                   i.alias("last")), lambda acc: acc["n"])
    # A lambda binds each intermediate array once.
    found = F.get(F.transform(F.transform(F.array(placed), starts), covered), F.lit(0))
    return (F.when(F.size(w) < 4, 0).when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
            .otherwise(found).cast("long"))


def base_rules(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
               max_repeated_percent: int = MAX_REPEATED_PERCENT) -> DataFrame:
    """Add the shape counts of each text and ``base_failed``.

    n_words; word_chars: characters in words; n_symbols: characters of
    ``SYMBOLS``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in 3-word windows found twice or more.  A null text
    counts as empty and fails.  Columns of these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    w = F.col("_words")
    lines = F.filter(F.split(t, "\n"), lambda x: F.trim(x, F.lit(WORD_BREAKS)) != "")
    windows = F.when(F.size(w) >= 4, F.transform(
        F.sequence(F.lit(2), F.size(w) - 1), lambda i: F.xxhash64(F.get(w, i - 2), F.get(w, i - 1), F.get(w, i))))
    return (docs.withColumn("_words", words(F.col(text))).withColumn("_windows", windows)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join(w, "")).cast("long"),
                "n_symbols": F.regexp_count(t, F.lit(f"[{SYMBOLS}]")).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": _repeated_words(w, F.col("_windows"))})
            .withColumn("base_failed", (F.col("n_words") < min_words) |
                        (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
            .drop("_words", "_windows"))


def _ngram_buckets(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """One row per token and per pair of neighbouring tokens of each document, as its ``bucket``.

    Tokens are runs of letters and digits, and runs of other signs.  The text
    itself is left out.
    """
    apart = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"([^\p{L}\p{N}\s]+)", " $1 ")
    t = F.col("_tokens")
    pairs = F.arrays_zip(t.alias("a"), F.slice(t, F.lit(2), F.size(t)).alias("b"))

    def bucket(*c):
        return F.pmod(F.xxhash64(*c), F.lit(buckets)).cast("int")
    return (docs.withColumn("_tokens", words(apart)).drop(text)
            .withColumn("_pair", F.explode(pairs)).drop("_tokens")
            .withColumn("bucket", F.explode(F.array(
                bucket("_pair.a"), F.when(F.col("_pair.b").isNotNull(), bucket("_pair.a", "_pair.b")))))
            .drop("_pair").filter("bucket is not null"))


def bucket_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text: str = "text",
                   buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """Log-likelihood ratio (trusted texts against all texts) of each n-gram bucket.

    ``trusted`` lists the ids of documents labelled as good.  The corpus side
    counts every document; the trusted side counts at most ``max_trusted`` of
    them.  Returns at most ``buckets`` rows (bucket, weight), none without
    trusted documents.
    """
    some = (trusted.select(F.col(id_col).alias("_id")).dropna().distinct()
            .orderBy(F.xxhash64("_id"), "_id").limit(max_trusted))
    marked = (docs.select(F.col(id_col).alias("_id"), text)
              .join(F.broadcast(some.withColumn("_trusted", F.lit(1))), "_id", "left").drop("_id"))
    counts = (_ngram_buckets(marked, text, buckets).groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("n_trusted")))
    totals = counts.agg(F.sum("n").alias("all_n"), F.sum("n_trusted").alias("all_trusted"))

    def share(n, total):
        return (1 - EVEN_SHARE) * F.col(n) / F.col(total) + EVEN_SHARE / buckets
    # The totals are one row.
    return (counts.join(F.broadcast(totals), F.col("all_trusted") > 0)
            .select("bucket", (F.log(share("n_trusted", "all_trusted")) - F.log(share("n", "all_n"))).alias("weight")))


def likeness(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text: str = "text",
             buckets: int = BUCKETS) -> DataFrame:
    """Mean weight of the n-grams of each document: (id, text_hash, ratio).

    Documents without an n-gram are left out; equal rows share one result row.
    """
    keyed = docs.select(F.col(id_col), F.xxhash64(text).alias("text_hash"), text)
    return (_ngram_buckets(keyed, text, buckets)
            .join(F.broadcast(weights), "bucket")
            .groupBy(id_col, "text_hash").agg(F.avg("weight").alias("ratio")))


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text: str = "text",
                  min_ratio: float = MIN_RATIO) -> DataFrame:
    """Every document with its shape counts, ``ratio`` and the verdict ``kept``.

    ``kept`` is false if a base rule fails or the ratio is below
    ``min_ratio``.  Without trusted documents, or for a text without n-grams,
    the ratio is null and only the base rules decide.  The text column is left
    out; other columns stay, and columns named like a result are replaced.
    """
    scores = likeness(docs, bucket_weights(docs, trusted, id_col, text), id_col, text)
    scores = scores.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("ratio"))
    judged = base_rules(docs.drop("ratio", "kept"), text).withColumn("_h", F.xxhash64(text)).drop(text)
    return (judged.join(scores, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_h") == F.col("_hash")), "left")
            .drop("_id", "_hash", "_h")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("ratio") >= min_ratio, F.lit(True))))
