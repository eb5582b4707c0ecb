"""Small column helpers: name keys, time arithmetic, buckets and fits.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Comparison key for names: lower-cased, white space trimmed at both ends.

    Server, database, link and option names compare ignoring case on the
    monitored platform; the stored text keeps its case.
    """
    return F.lower(F.trim(col(c)))


def rtrim_key(c) -> Column:
    """Key that ignores case and trailing spaces but keeps leading spaces."""
    return F.lower(F.rtrim(col(c)))


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when reversed)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def seconds_between(start, end) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end).cast("double") / F.lit(1e6)


def whole_seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")


def days_since(ts, origin) -> Column:
    """Fractional days from ``origin`` (a literal) to ``ts``."""
    return micros_between(ts_lit(origin), ts).cast("double") / F.lit(86_400e6)


def bucket_start(ts, duration: str) -> Column:
    """Start of the half-open, epoch-aligned bucket of ``duration`` holding ``ts``."""
    return F.window(col(ts), duration).start


def ols_slope(x, y) -> Column:
    """Least-squares slope of y on x as an aggregate; NULL when x has no spread."""
    return F.when(F.var_pop(col(x)) > 0, F.covar_pop(col(y), col(x)) / F.var_pop(col(x)))


def small_distinct_count(c) -> Column:
    """Distinct non-NULL values of ``c`` in a group, for groups whose distinct
    values are few by nature (servers of the fleet, databases of a server,
    days of a history).  Kept as one set per group, so the aggregation runs
    in a single pass instead of Spark's expand-and-aggregate-twice rewrite of
    a distinct count beside other aggregates.
    """
    return F.size(F.collect_set(col(c))).cast("long")


def dedupe(df: DataFrame) -> DataFrame:
    """Collapse exact repeated rows (a shuffle on all columns, map-side combined)."""
    return df.dropDuplicates()


def previous_values(df: DataFrame, keys: list[str], order_cols: list[str], chunk: Column,
                    value_cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``value_cols`` per ``keys`` in ``order_cols`` order.

    Equivalent to ``lag`` over ``Window.partitionBy(keys).orderBy(order_cols)``
    but safe under key skew: the window runs per key *and* chunk (for example
    the day of the timestamp), so a key holding a large share of the rows is
    spread over many tasks.  The first row of each chunk takes its previous
    values from the last row of the nearest earlier non-empty chunk, found in
    a per-(key, chunk) summary that holds one row per chunk.  ``order_cols``
    must be a total order within a key and ``chunk`` must not decrease along
    it.
    """
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    out = (df.withColumn("_chunk", chunk)
           .withColumn("_first_in_chunk", F.row_number().over(w) == 1)
           .withColumn("_last_in_chunk", F.lead(F.lit(1)).over(w).isNull()))
    for c in value_cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    # The per-chunk summary comes from the same windowed rows, so the input
    # is read and shuffled once and the exchange is reused.
    last = out.filter("_last_in_chunk").select(*keys, "_chunk", F.struct(*value_cols).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.select(*keys, "_chunk", F.lag("_last").over(wc).alias("_carry"))
    out = out.join(carry, [*keys, "_chunk"], "left")
    for c in value_cols:
        out = out.withColumn(prefix + c, F.when(F.col("_first_in_chunk"), F.col("_carry")[c])
                             .otherwise(F.col(prefix + c)))
    return out.drop("_chunk", "_first_in_chunk", "_last_in_chunk", "_carry")


def number_within_keys(df: DataFrame, keys: list[str], order_cols: list[str], chunk: Column,
                       name: str = "_rn") -> DataFrame:
    """Number rows 1..n per ``keys`` in ``order_cols`` order, spread over chunks.

    Rows are numbered within each (key, chunk) and shifted by the row counts
    of the key's earlier chunks, taken from a one-row-per-chunk summary, so
    a key with a large share of the rows is not numbered in a single task.
    ``chunk`` must not decrease along ``order_cols``.
    """
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    local = df.withColumn("_chunk", chunk).withColumn("_local", F.row_number().over(w).cast("long"))
    sizes = local.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*keys, "_chunk"])
            .withColumn(name, F.col("_off") + F.col("_local")).drop("_chunk", "_local", "_off"))


def previous_rows_stats(df: DataFrame, keys: list[str], order_cols: list[str], chunk: Column,
                        value: str, rows: int) -> DataFrame:
    """Count, mean and population standard deviation of ``value`` over the
    previous ``rows`` rows of each key (fewer at the start).

    Skew-safe: rows are numbered per key, cut into blocks of ``rows``
    consecutive rows, and every block is copied into the next one, so each
    window partition holds at most ``2 * rows`` rows and still sees all of a
    row's predecessors.  Linear in the rows: the previous ``rows`` rows are the
    end of the block before and the start of the row's own block, and both
    parts come from running aggregates, one from either side.  Nothing is
    subtracted, so a huge value leaves no trace once it is out of reach.
    ``value`` must not be NULL.  Adds ``_prev_n``, ``_prev_mean`` and
    ``_prev_std``.
    """
    numbered = number_within_keys(df, keys, order_cols, chunk, "_rn")
    own = F.floor((F.col("_rn") - 1) / F.lit(rows)).cast("long")
    copies = (numbered.withColumn("_own", own)
              .withColumn("_block", F.explode(F.array("_own", F.col("_own") + 1))).repartition(*keys, "_block"))
    v = F.col(value).cast("double")
    half = Window.partitionBy(*keys, "_block", "_own")

    def stats(order, last, ref):
        w = half.orderBy(order).rowsBetween(Window.unboundedPreceding, last)
        x = v - F.col(ref)
        return F.struct(F.count(x).over(w).alias("n"), F.avg(x).over(w).alias("mean"), F.var_pop(x).over(w).alias("var"),
                        F.min(v).over(w).alias("low"), F.max(v).over(w).alias("high"), F.col(ref).alias("ref"))
    whole = Window.partitionBy(*keys, "_block").orderBy("_rn")
    # Each part is measured from a value that all its frames hold, so large values keep their digits.
    framed = (copies.withColumn("_last", F.first(v).over(half.orderBy(F.desc("_rn"))))
              .withColumn("_end", stats(F.desc("_rn"), Window.currentRow, "_last"))
              .withColumn("_first", F.first(v).over(half.orderBy("_rn")))
              .withColumn("_start", stats(F.asc("_rn"), -1, "_first"))
              .withColumn("_end", F.lag("_end", rows).over(whole))
              .filter(F.col("_block") == F.col("_own")))

    def part(name, field):
        return F.coalesce(F.col(name)[field], F.lit(0))
    n1, n2 = part("_end", "n"), part("_start", "n")
    n = F.nullif(n1 + n2, F.lit(0))
    low, high = F.least("_end.low", "_start.low"), F.greatest("_end.high", "_start.high")
    ref = F.coalesce("_end.ref", "_start.ref")
    mean1, mean2 = part("_end", "mean"), F.col("_start.ref") - ref + part("_start", "mean")
    mean = ref + (n1 * mean1 + n2 * mean2) / n
    var = ((n1 * part("_end", "var") + n2 * part("_start", "var")) / n
           + (mean1 - mean2) * (mean1 - mean2) * (n1 / n) * (n2 / n))
    return (framed.withColumn("_prev_n", n1 + n2)
            .withColumn("_prev_mean", F.when(low == high, low).otherwise(mean))
            .withColumn("_prev_std", F.when(low == high, F.lit(0.0)).otherwise(F.sqrt(var)))
            .drop("_block", "_own", "_rn", "_last", "_end", "_first", "_start"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      chunk_width: int = 1 << 16, count_col: str | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles of an integer column per key.

    Same result as ``percentile``: for ``n`` values the percentile ``p`` lies
    at 0-based rank ``p * (n - 1)``, between the values at its floor and
    ceiling ranks.  ``percentile`` keeps every distinct value of a group in
    one task's memory; here no step holds a whole group.  Values are counted
    per (key, value) with a map-side combine.  Ranks are found per key and
    value chunk (``chunk_width`` consecutive integers, so a chunk holds at
    most that many distinct values), shifted by the counts of the key's
    earlier chunks from a one-row-per-chunk summary.  Only the values that
    hold a wanted rank reach the last aggregate.  NULLs are ignored; returns
    ``keys`` plus one DOUBLE column per entry of ``probs`` (name -> p), and
    the number of non-NULL values as ``count_col`` when one is named.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_chunk", F.floor(F.col(value) / F.lit(chunk_width)).cast("long")))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_before", F.coalesce(F.sum("_c").over(in_chunk), F.lit(0)))
    sizes = counts.groupBy(*keys, "_chunk").agg(F.sum("_c").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
                           F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"))
    ranked = (local.join(offsets, [*keys, "_chunk"])
              .withColumn("_start", F.col("_off") + F.col("_before"))
              .withColumn("_end", F.col("_start") + F.col("_c") - 1))
    pos = {name: F.lit(float(p)) * (F.col("_total") - 1) for name, p in probs.items()}
    wanted = {}
    for name, at in pos.items():
        wanted[f"_lo_{name}"] = F.floor(at)
        wanted[f"_hi_{name}"] = F.ceil(at)

    def holds(rank):
        return (F.col("_start") <= rank) & (rank <= F.col("_end"))
    hit = None
    for rank in wanted.values():
        hit = holds(rank) if hit is None else hit | holds(rank)
    picked = (ranked.filter(hit).groupBy(*keys)
              .agg(F.first("_total").alias("_total"),
                   *[F.max(F.when(holds(rank), F.col(value))).alias(n) for n, rank in wanted.items()]))
    out = []
    for name, p in probs.items():
        at = F.lit(float(p)) * (F.col("_total") - 1)
        lo, hi = F.col(f"_lo_{name}").cast("double"), F.col(f"_hi_{name}").cast("double")
        out.append(F.when(F.floor(at) == F.ceil(at), lo)
                   .otherwise((F.ceil(at) - at) * lo + (at - F.floor(at)) * hi).alias(name))
    if count_col:
        out.append(F.col("_total").cast("long").alias(count_col))
    return picked.select(*keys, *out)


def latest_before(rows: DataFrame, marks: DataFrame, keys: list[str], row_time: str, mark_time: str,
                  mark_order: list[str], chunk: str = "HOUR", name: str = "_mark") -> DataFrame:
    """Add to every row the latest mark of its keys at or before its time, as a struct; NULL if there is none.

    Of marks with one time the greatest by ``mark_order`` counts.  ``marks``
    has the keys, ``mark_time`` and whatever the struct shall hold.  Both sides
    meet per key and ``chunk`` of time, and a one-row-per-chunk summary carries
    the last mark over to later chunks, so no task gets all rows of a key.
    Times must not be NULL.
    """
    rest = [c for c in marks.columns if c not in (*keys, mark_time, *mark_order)]
    mark = F.struct(mark_time, *mark_order, *rest)
    sides = (rows.select(*keys, F.col(row_time).alias("_at"), F.struct(*rows.columns).alias("_row"))
             .unionByName(marks.select(*keys, F.col(mark_time).alias("_at"), mark.alias("_own")), allowMissingColumns=True)
             .withColumn("_chunk", F.date_trunc(chunk, "_at")))
    # A mark counts for rows of the same moment.
    so_far = (Window.partitionBy(*keys, "_chunk").orderBy("_at", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sides.groupBy(*keys, "_chunk").agg(F.max("_own").alias("_last"))
               .select(*keys, "_chunk", F.max("_last").over(earlier).alias("_carried")))
    return (sides.withColumn("_own", F.max("_own").over(so_far)).filter("_row is not null")
            .join(carried, [*keys, "_chunk"], "left").select("_row.*", F.coalesce("_own", "_carried").alias(name)))
