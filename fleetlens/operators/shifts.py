"""Lasting changes of a server's load, found by cutting its history into level segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_HOURS = 24
SEGMENTS = ("server_id long, segment int, first_hour timestamp_ntz, last_hour timestamp_ntz, hours long, "
            "mean_cpu double, shift double")
# So many values are cut at a time, of one server or many: they stay in a processor's cache.
TOGETHER = 2 ** 15


def level_segments(values: np.ndarray, penalty: float, shortest: int = MIN_HOURS) -> list[int]:
    """Starts of the segments with the least squared deviations from their means plus ``penalty`` each.

    Segments have at least ``shortest`` values, or there is one.  Of equally good
    cuttings one with the fewest segments and then the earliest cuts wins.
    """
    return cut_together([values], [penalty], shortest)[0]


def cut_together(series: list[np.ndarray], penalties: list[float], shortest: int = MIN_HOURS) -> list[list[int]]:
    """``level_segments`` of several series, each step taken for all of them at once.

    Works from the end, where all series are aligned.  A cut that is no longer
    worth it for any of them is not looked at again, so the time stays near
    linear where levels do change.
    """
    m, n = len(series), max(map(len, series))
    first = np.array([n - len(v) for v in series])
    values = np.zeros((m, n))
    for row, v in zip(values, series):
        row[n - len(v):] = v - v.mean()
    # Sums from each place to the end.
    sums, squares = (np.c_[np.cumsum(x[:, ::-1], axis=1)[:, ::-1], np.zeros(m)] for x in (values, values * values))
    near = 1e-9 * np.maximum(squares[:, 0], 1e-12)
    penalties, each = np.asarray(penalties, float), np.arange(m)
    best, count, after = np.zeros((m, n + 1)), np.zeros((m, n + 1), int), np.full((m, n + 1), n)
    # Places of the cuts still looked at, ascending from ``head`` on, with their sums and the cost from there on.
    head = n
    place, cut_sums, cost = np.full(n + 1, n), np.zeros((m, n + 1)), np.zeros((m, n + 1))
    spent = np.zeros(0, bool)                               # cuts that serve no start from the next look on
    for i in range(n - shortest, -1, -1):
        new = i + shortest
        if new <= n - shortest:
            head -= 1
            place[head], cut_sums[:, head], cost[:, head] = new, sums[:, new], best[:, new] - squares[:, new]
        look = (n - shortest - i) % shortest == 0
        if look and spent.any():
            keep = np.r_[np.arange(head, n + 1 - len(spent)), n + 1 - len(spent) + np.flatnonzero(~spent)]
            head = n + 1 - len(keep)
            place[head:], cut_sums[:, head:], cost[:, head:] = place[keep], cut_sums[:, keep], cost[:, keep]
        total = cut_sums[:, head:] - sums[:, i, None]
        total *= total
        total *= -1.0 / (place[head:] - i)
        total += cost[:, head:]
        limit = total.min(axis=1) + near
        good = total <= limit[:, None]
        pick = good.argmax(axis=1)
        for row in np.flatnonzero(pick + good[:, ::-1].argmax(axis=1) != total.shape[1] - 1):
            ties = np.flatnonzero(good[row])
            pick[row] = ties[np.argmin(count[row, place[head + ties]])]
        least, to = total[each, pick], place[head + pick]
        best[:, i] = np.maximum(least + squares[:, i], 0.0) + penalties
        count[:, i], after[:, i] = count[each, to] + 1, to
        if look:
            # From starts at least one segment earlier, cutting here as well is better than cutting only there.
            spent = ((total > (least + penalties + near)[:, None]) | (first > i)[:, None]).all(axis=0)
    out = []
    for row, at in enumerate(first):
        starts = [0]
        if n - at >= 2 * shortest:
            while (at := after[row, at]) < n:
                starts.append(int(at - first[row]))
        out.append(starts)
    return out


def _whole_servers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that hold all rows of their servers, with the place where each server starts."""
    held, n = [], 0

    def table() -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks()
        number = rows["server_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        return rows, np.flatnonzero(np.r_[True, np.diff(number) != 0])
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= 4 * TOGETHER:
            rows, starts = table()
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), starts[:-1]
            held, n = rows.slice(starts[-1]).to_batches(), 0
    if sum(map(len, held)):
        yield table()


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of every server from its rows in order of time."""
    for rows, servers in _whole_servers(batches):
        level, cpu = rows["level"].to_numpy(), rows["cpu_percent"].to_numpy().astype(float)
        sizes = np.diff(np.r_[servers, len(rows)])
        order, cuts = np.argsort(sizes, kind="stable")[::-1], [None] * len(servers)
        at = 0
        while at < len(order):
            some = order[at:at + max(1, TOGETHER // sizes[order[at]])]
            series = [level[servers[k]:servers[k] + sizes[k]] for k in some]
            noise = [np.mean(np.diff(v) ** 2) / 2 if len(v) > 1 else 0.0 for v in series]
            for k, starts in zip(some, cut_together(series, [10 * np.log(len(v)) * x for v, x in zip(series, noise)])):
                cuts[k] = starts
            at += len(some)
        number = np.concatenate([np.arange(1, len(c) + 1) for c in cuts])
        first = np.concatenate([s + np.array(c) for s, c in zip(servers, cuts)])
        hours = np.diff(np.r_[first, len(rows)])
        mean = np.add.reduceat(level, first) / hours
        shift = np.r_[0.0, np.diff(mean)]
        yield pa.RecordBatch.from_arrays(
            [rows["server_id"].take(first).combine_chunks(), pa.array(number, pa.int32()),
             rows["hour_start"].take(first).combine_chunks(), rows["hour_start"].take(first + hours - 1).combine_chunks(),
             pa.array(hours), pa.array(np.add.reduceat(cpu, first) / hours), pa.array(shift, mask=number == 1)],
            names=["server_id", "segment", "first_hour", "last_hour", "hours", "mean_cpu", "shift"])


def load_shifts(load: DataFrame) -> DataFrame:
    """Level segments of every server's CPU load, apart from its rhythm over the day and the week.

    Each value is measured from the server's mean at that hour of day on
    working days or weekends.  A server's hours, one small row each, are cut in
    one task, many servers at a time.
    """
    hours = (load.filter("cpu_percent is not null").select("server_id", "hour_start", "cpu_percent")
             .repartition("server_id").dropDuplicates(["server_id", "hour_start"]))
    alike = Window.partitionBy("server_id", F.hour("hour_start"), F.weekday("hour_start") >= 5)
    reduced = hours.select("server_id", "hour_start", "cpu_percent",
                           (F.col("cpu_percent") - F.avg("cpu_percent").over(alike)).alias("level"))
    return reduced.sortWithinPartitions("server_id", F.asc_nulls_last("hour_start")).mapInArrow(_segments, SEGMENTS)
