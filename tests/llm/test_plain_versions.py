"""Text operators against plain Python that works out the same columns from their definition.

All texts and conversations here are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import chat, decontaminate, quality, simhash

WORDS = "Stone rain hill Über fox 中文 wall a lazy old 42 river".split()


def texts(n, seed):
    rng = random.Random(seed)
    made = ["".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t", "\x0b", ", ", " #", "| ", "\n \n"]) for _ in range(rng.randint(1, 60)))
            for _ in range(n)]
    return [*made, made[0], None, "", " \n", "#|<>", "one\n\none\none ", "A b", "a B c"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_fingerprints(spark):
    rows = texts(40, 1)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for r in docs.select("text", simhash.simhash("text", 3).alias("fp")).collect():
        w = words("".join(c.lower() if c.isascii() else c for c in r.text or ""))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fp % (1 << 64) == want


def test_symbols_and_repeated_lines(spark):
    docs = spark.createDataFrame([(t,) for t in texts(40, 2)], "text string")
    for r in quality.base_rules(docs).collect():
        lines = Counter(x for x in (r.text or "").split("\n") if words(x))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.n_dup_lines == sum(lines.values()) - len(lines)


def test_likeness_to_trusted_texts(spark):
    rows = [t for t in texts(30, 3) if t]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    trusted = set(range(0, len(rows), 3))

    def buckets(text):
        tokens = re.findall(r"[^\W_]+|[^\w\s]+", text)
        h = [xxhash.xxh64_intdigest(t.encode(), 42) for t in tokens]
        pairs = [xxhash.xxh64_intdigest(t.encode(), seed) for t, seed in zip(tokens[1:], h)]
        return [x % quality.BUCKETS for x in h + pairs]
    every = Counter(b for t in rows for b in buckets(t))
    good = Counter(b for i in trusted for b in buckets(rows[i]))

    def share(counts, b):
        return (1 - quality.EVEN_SHARE) * counts[b] / counts.total() + quality.EVEN_SHARE / quality.BUCKETS
    got = quality.judge_quality(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id long")).collect()
    for r in got:
        b = buckets(rows[r.doc_id])
        want = sum(math.log(share(good, x) / share(every, x)) for x in b) / len(b) if b else None
        assert r.ratio == want or math.isclose(r.ratio, want, abs_tol=1e-9)


def test_conversation_columns(spark):
    rng = random.Random(4)
    said = [*texts(20, 5), r"\### Assistant: </turn> ok", "\\", "### : "]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(said)) for c in range(12) for t in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    template = chat.share_template(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    got = {r.conv_id: r for r in chat.conversation_digests(turns, template).collect()}
    assert len(got) == 12
    for c, r in got.items():
        mine = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        learnt = "".join(text for role, text in mine if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(mine), len(learnt))
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        assert r.loss_sha256 == sha256(learnt.encode()).hexdigest()
        assert r.formatted_chars == sum(len(f"### {chat.escape(a)}: {chat.escape(b)}</turn>\n") for a, b in mine)


def distance_within(item, text):
    """Smallest edit distance of the item to any part of the text, cell by cell."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        last, row[0] = row[0], 0
        for i, x in enumerate(item, 1):
            last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (x != c))
        best = min(best, row[-1])
    return best


def test_leaks_within_their_budget(spark):
    rng = random.Random(6)
    plain = "stone rain hill fox wall lazy old river green cloud".split()
    items = [" ".join(rng.choice(plain) for _ in range(rng.randint(9, 20))) for _ in range(8)]
    docs = [" ".join(rng.choice(plain) for _ in range(30)) for _ in range(5)]
    for item in items:
        for edits in range(8):
            changed = list(item)
            for _ in range(edits):
                at = rng.randrange(len(changed))
                changed[at:at + 1] = rng.choice([[], ["x"], [changed[at], "y"]])
            docs.append(f"{rng.choice(plain)} {''.join(changed)} {rng.choice(plain)}")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {(r.doc_id, r.m.item_id): r.m.distance
           for r in frame.select("doc_id", F.explode(decontaminate.leaked_items("text", bench)).alias("m")).collect()}
    want = {(d, i): n for d, text in enumerate(docs) for i, item in enumerate(items)
            if (n := distance_within(item, text)) <= int(len(item) * decontaminate.MAX_ERROR_SHARE)}
    assert got == want and len(want) > 10
