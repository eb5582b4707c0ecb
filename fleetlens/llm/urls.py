"""Allow and block rules for URLs.

A rule names a host and a path prefix and holds for the host and all its
subdomains.  The canonical URLs of the rules (host and path, nothing between)
go into a blocked Bloom filter that is sent to every executor.  Each page URL
offers the shorter URLs a rule could name; only those the filter lets pass are
joined with the rules, which removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ragged import list_array

WORDS_PER_BLOCK = 8                 # 64-bit words of one block; a key sets one bit in each
BITS_PER_KEY = 16
# The filter never grows beyond this; more rules only let more URLs through to the join.
MAX_FILTER_BYTES = 16 << 20


def host_of(url) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _places(key_hash: Column, blocks: int) -> list[tuple[Column, Column]]:
    """Word number and bit of a key in each word of its block."""
    block = F.pmod(key_hash, F.lit(blocks))
    second = F.xxhash64(key_hash)
    return [(block * WORDS_PER_BLOCK + i, F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)))
            for i in range(WORDS_PER_BLOCK)]


def bloom_filter(keys: DataFrame, key: str = "key") -> np.ndarray:
    """Blocked Bloom filter of a text column, as 64-bit words."""
    n = keys.count()
    blocks = max(1, min(n * BITS_PER_KEY // 512 + 1, MAX_FILTER_BYTES // (8 * WORDS_PER_BLOCK)))
    bits = F.array(*[F.struct(w.alias("word"), F.expr("1L").alias("one"), b.cast("int").alias("bit"))
                     for w, b in _places(F.col("_h"), blocks)])
    words = (keys.select(F.xxhash64(key).alias("_h")).select(F.explode(bits).alias("b"))
             .groupBy("b.word").agg(F.bit_or(F.expr("shiftleft(b.one, b.bit)")).alias("bits")).toPandas())
    out = np.zeros(blocks * WORDS_PER_BLOCK, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def _passes(filter_words):
    """Column function: of an array of keys' places, which may be in the filter."""
    @F.arrow_udf("array<boolean>")
    def passes(first: pa.Array, seconds: pa.Array) -> pa.Array:
        words = filter_words.value
        word = first.values.to_numpy().astype(np.int64) * WORDS_PER_BLOCK
        second = seconds.values.to_numpy().view(np.uint64)
        hit = np.ones(len(word), dtype=bool)
        for i in range(WORDS_PER_BLOCK):
            hit &= (words[word + i] >> (second >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)
        return list_array(hit, np.diff(first.offsets.to_numpy()))
    return passes


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has host, path and verdict.  Of several rules that fit, the
    longest (host and path together) wins, of equal ones that with the longer
    host, then the verdict later in the alphabet.  Where none fits, and for a
    null URL, ``rule`` is null and the verdict is ``default``.  Columns of
    these names are replaced.
    """
    spark = pages.sparkSession
    rules = rules.select(F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
                         F.col("verdict")).filter("rule_host is not null and verdict is not null").distinct()
    rules = rules.withColumn("key", F.concat("rule_host", "rule_path"))
    # What a URL is cut down to: every pair of label count and path length among
    # the rules, of which there are few however long the list is.
    shapes = (rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars"))
              .distinct().collect())
    words = bloom_filter(rules)
    blocks, shared = len(words) // WORDS_PER_BLOCK, spark.sparkContext.broadcast(words)
    keys = F.array_distinct(F.array(*[F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars))
                                      for s in shapes]).cast("array<string>"))
    urls = (pages.select(url).filter(F.col(url).isNotNull()).distinct()
            .withColumns({"host": host_of(url), "path": path_of(url)}).withColumn("keys", keys)
            .withColumn("hits", _passes(shared)(
                F.transform("keys", lambda k: F.pmod(F.xxhash64(k), F.lit(blocks))),
                F.transform("keys", lambda k: F.xxhash64(F.xxhash64(k))))))
    possible = urls.select(F.col(url).alias("_url"), F.explode(F.arrays_zip("keys", "hits")).alias("k")).filter("k.hits")
    best = (possible.select("_url", F.col("k.keys").alias("key")).join(rules, "key")
            .groupBy("_url").agg(F.max(F.struct(F.length("key"), F.length("rule_host"), "verdict", "key")).alias("best")))
    out = pages.drop("host", "path", "rule", "verdict")
    return (out.join(best, F.col(url) == F.col("_url"), "left")
            .withColumns({"host": host_of(url), "path": path_of(url), "rule": F.col("best.key"),
                          "verdict": F.coalesce("best.verdict", F.lit(default))}).drop("_url", "best"))
