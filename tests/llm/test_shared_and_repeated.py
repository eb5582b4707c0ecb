"""Periodic runs, conversation prefixes and exact copies against brute force, with odd rows.

All texts and conversations here are made up for the tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import exact, periods, prefixes


def plain_runs(words):
    """Runs by comparing the words with themselves, shifted by every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for end, s in enumerate(same):
            if not s:
                length = end - start + period
                if end > start and length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "é " * 5, "é " * 6, "x" * 40_000, "word " * 20_000, "a b c d " * 4 + "a b",
             "a a b " * 9 + "a a a a a a"]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 90):
            phrase = [rng.choice("abcd") for _ in range(rng.randint(1, 8))]
            words += (phrase * rng.randint(1, 8))[:rng.randint(1, 60)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r.p for r in docs.select("doc_id", periods.periodic_runs("text").alias("p")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert docs.limit(0).select(periods.periodic_runs("text")).count() == 0


def plain_trie(convs):
    """Every node of the trie over {id: [(role, text), ...]}, by listing all prefixes."""
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children.update(u[:-1] for u in members if u)
    leaves, saved = Counter(), Counter()
    for u in members:
        for d in range(len(u) + 1):
            leaves[u[:d]] += not children[u]
            saved[u[:d]] += (len(members[u]) - 1) * (len(u[-1][1]) if u else 0)
    return Counter((min(m), len(u), min(members[u[:-1]]) if u else None, len(m), children[u], leaves[u], saved[u],
                    hashlib.sha256(",".join(map(str, sorted(ends[u]))).encode()).hexdigest()) for u, m in members.items())


@pytest.mark.parametrize("n", [1, 300])
def test_prefix_trie_matches_brute_force(spark, n):
    rng = random.Random(9)
    convs = {c: [(rng.choice("ua"), rng.choice(["a", "中文", ""])) for _ in range(rng.choice([0, 1, 2, 3, 6, 40]))]
             for c in rng.sample(range(-50, 2000), n)}
    for c in sorted(convs)[::3]:                            # one conversation that very many hold
        convs[c] = [("u", "hello"), ("a", "hello"), ("u", "")]
    rows = [(c, i or None, r or None, t or None, b"old") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "u", "belongs nowhere", b"old"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path binary")
    ids = spark.createDataFrame([(c,) for c in [*convs, None]], "conv_id long")
    got = prefixes.prefix_trie(prefixes.conversation_paths(turns, ids), shard=20).collect()
    assert Counter(map(tuple, got)) == plain_trie(convs)


def test_prefix_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(prefixes.conversation_paths(turns)).count() == 0


def copies_agree(spark, path, **options):
    """Compare the groups of ``path`` with grouping its rows in plain Python; returns the number of rows."""
    groups = defaultdict(list)
    for r in spark.read.parquet(path).collect():
        groups[r.text or ""].append(-1 if r.doc_id is None else r.doc_id)
    got = exact.find_copies(spark, path, **options).fillna(-1).collect()
    assert Counter((r.id, r.keep_id, r.group_size) for r in got) == Counter(
        (i, max(ids), len(ids)) for ids in groups.values() for i in ids)
    assert all(r.id == r.keep_id for r in got if r.kept)
    assert Counter(r.digest for r in got if r.kept).total() == len(groups)
    return len(got)


@pytest.fixture()
def copied(spark, scratch, monkeypatch):
    monkeypatch.setattr(exact, "LEAST", 10)                 # groups of more rows are dealt out
    rng = random.Random(10)
    rows = [(rng.choice([None, *range(300)]), rng.choice(["a", "a ", "b" * 3000, "", None, str(i)]), "old") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    return docs, f"{scratch}/docs"


def test_copies_match_brute_force(spark, copied, scratch):
    docs, path = copied
    assert copies_agree(spark, path) == 400
    docs.limit(0).write.parquet(f"{scratch}/none")
    assert copies_agree(spark, f"{scratch}/none") == 0


def test_different_texts_with_one_digest_stay_apart(spark, copied):
    assert copies_agree(spark, copied[1], digest=lambda text: F.crc32(text.cast("binary")) % 3) == 400


def test_new_files_join_the_stored_groups(spark, copied, scratch):
    docs, path = copied
    store = f"{scratch}/store"
    assert copies_agree(spark, path, store=store) == 400
    docs.limit(30).write.mode("append").parquet(path)
    assert copies_agree(spark, path, store=store) == 430
