"""Frequent statement shapes: bounds against exact counts, for any order and cut into batches."""

import os
import random
from collections import Counter

import pytest

from fleetlens.streaming import statements


def within_bounds(got, exact, slack):
    total = sum(exact.values())
    listed = {r.shape: r.estimated_count for r in got}
    assert {r.total_events for r in got} <= {total}
    assert all(s in listed for s, n in exact.items() if n > 0.001 * total)
    for shape, n in listed.items():
        assert exact[shape] >= 0.0005 * total and exact[shape] <= n <= exact[shape] + slack * total
    return listed


@pytest.mark.parametrize("order", ["rising", "mixed"])
def test_counts_stay_within_their_bounds(spark, order):
    rng = random.Random(5)
    events = [f"rare {rng.randrange(30_000)}" for _ in range(60_000)] + [f"common {k}" for k in range(30) for _ in range(20 * k)]
    events.sort() if order == "rising" else rng.shuffle(events)
    kept = None
    for at in range(0, len(events), 20_000):
        counts = spark.createDataFrame(list(Counter(events[at:at + 20_000]).items()), "shape string, n long")
        kept = statements.add_counts(kept, counts, counters=5_000).checkpoint()
        assert kept.count() <= 5_001
    assert len(within_bounds(statements.frequent_statements(kept).collect(), Counter(events), 0.0002)) > 20


def test_feed_in_one_or_many_batches_and_after_a_stop(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    events = spark.read.parquet(f"{folder}/xevents.parquet")
    from fleetlens.operators.events import parse_events
    from fleetlens.operators.events import statements as shapes
    exact = Counter(r.shape for r in shapes(parse_events(events, {}, dedupe=False)).select("shape").collect())
    events.repartition(4).write.parquet(f"{scratch}/xevents.parquet")
    got = statements.run_stream_frequent_statements(spark, scratch, f"{scratch}/many", max_bytes=1).collect()
    listed = within_bounds(got, exact, 0.0002)
    assert within_bounds(statements.run_stream_frequent_statements(spark, folder).collect(), exact, 0.0002) == listed
    # Started again without new input, it gives the same; new rows add to it.
    again = statements.run_stream_frequent_statements(spark, scratch, f"{scratch}/many").collect()
    assert within_bounds(again, exact, 0.0002) == listed
    events.repartition(1).write.mode("append").parquet(f"{scratch}/xevents.parquet")
    more = statements.run_stream_frequent_statements(spark, scratch, f"{scratch}/many").collect()
    within_bounds(more, Counter({s: 2 * n for s, n in exact.items()}), 0.0002)
