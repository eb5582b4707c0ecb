"""Columns that a subscriber probably still has under an old name."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENAMES = "server_id long, job_name string, table_name string, new_name string, old_name string, cost double"
OTHER_TYPE, OTHER_PLACE = Fraction(1, 2), Fraction(1, 4)


def edit_distance(a: str, b: str) -> int:
    """Single characters to insert, delete or replace to turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _assign(cost: list[list[Fraction]]) -> tuple[list[int], list[Fraction], list[Fraction]]:
    """Cheapest column for every row (no more rows than columns), with the prices that prove it.

    Successive shortest paths.  ``cost[i][j] - rows[i] - columns[j]`` is never
    negative and is 0 for the pairs of every cheapest assignment.
    """
    n, m = len(cost), len(cost[0])
    rows, columns, owner = [Fraction(0)] * (n + 1), [Fraction(0)] * (m + 1), [0] * (m + 1)
    for i in range(1, n + 1):
        owner[0], j = i, 0
        least, came, used = [None] * (m + 1), [0] * (m + 1), [False] * (m + 1)
        while owner[j]:
            used[j], best, following = True, None, 0
            for k in range(1, m + 1):
                if not used[k]:
                    left = cost[owner[j] - 1][k - 1] - rows[owner[j]] - columns[k]
                    if least[k] is None or left < least[k]:
                        least[k], came[k] = left, j
                    if best is None or least[k] < best:
                        best, following = least[k], k
            for k in range(m + 1):
                if used[k]:
                    rows[owner[k]] += best
                    columns[k] -= best
                elif least[k] is not None:
                    least[k] -= best
            j = following
        while j:
            owner[j], j = owner[came[j]], came[j]
    chosen = [0] * n
    for j in range(1, m + 1):
        if owner[j]:
            chosen[owner[j] - 1] = j - 1
    return chosen, rows[1:], columns[1:]


def cheapest_pairs(cost: list[list[Fraction]]) -> list[tuple[int, int]]:
    """As many (row, column) pairs as possible for the least total cost; of equally cheap ones the first in order."""
    def total(rows: list[int], columns: list[int]) -> Fraction:
        if not rows or not columns:
            return Fraction(0)
        part = [[cost[i][j] for j in columns] for i in rows]
        if len(rows) > len(columns):
            part = [list(c) for c in zip(*part)]
        return sum((part[i][j] for i, j in enumerate(_assign(part)[0])), Fraction(0))
    rows, columns, pairs = list(range(len(cost))), list(range(len(cost[0]))), []
    left = total(rows, columns)
    while rows and columns:
        i, rest = rows[0], rows[1:]
        for j in columns:
            others = [c for c in columns if c != j]
            # A row may stay alone only if there are more rows than columns.
            if cost[i][j] <= left and cost[i][j] + total(rest, others) == left:
                pairs.append((i, j))
                left, columns = left - cost[i][j], others
                break
        rows = rest
    return pairs


def column_renames(catalog: DataFrame) -> DataFrame:
    """Published columns paired with those that only the subscriber has, cheapest pairing per table.

    A pair costs the share of its names that differs, more if type or position
    differ.  Only columns that one side lacks reach the pairing, which works on
    one table at a time.  Low cost means a likely rename.
    """
    table = ["server_id", "job_name", "table_name"]
    # Of names that differ in case only, the first column counts.
    c = (catalog.groupBy("server_id", F.lower("job_name").alias("job_name"), F.lower("table_name").alias("table_name"),
                         F.lower("column_name").alias("key"))
         .agg(*[F.min(F.when(F.col("side") == side, F.struct("ordinal", "column_name", F.lower("data_type").alias("data_type"))))
                .alias(side) for side in ("publisher", "subscriber")]))
    alone = c.filter("publisher is null or subscriber is null")

    def pair(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("key")
        new, old = ([r for r in frame.itertuples() if r.published == side] for side in (True, False))
        if not new or not old:
            return pd.DataFrame(columns=[f.split()[0] for f in RENAMES.split(", ")])
        cost = [[Fraction(edit_distance(a.key, b.key), max(len(a.key), len(b.key), 1)) + OTHER_TYPE * (a.data_type != b.data_type)
                 + OTHER_PLACE * (a.ordinal != b.ordinal) for b in old] for a in new]
        first = frame.iloc[0]
        return pd.DataFrame([(first.server_id, first.job_name, first.table_name, new[i].column_name, old[j].column_name,
                              float(cost[i][j])) for i, j in cheapest_pairs(cost)],
                            columns=[f.split()[0] for f in RENAMES.split(", ")])
    return (alone.select(*table, "key", F.col("publisher").isNotNull().alias("published"), F.coalesce("publisher", "subscriber").alias("c"))
            .select(*table, "key", "published", "c.*").groupBy(*table).applyInPandas(pair, RENAMES))
