"""Language-model scores of documents by masked pseudo-likelihood.

A small network predicts every token from two tokens on either side.  Tokens
are the most common words of the corpus; rarer words share one token, whose
probability is dealt out among them by how often each occurs.  Tokens are put into classes of like frequency, and a probability is that of the class
times that of the token within it, which keeps each step cheap.  The sum of the
log-probabilities of a document's words is its pseudo-likelihood.

Training goes over every document: each partition improves its own copy of the
weights, and the copies are averaged by their number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ragged import list_array, offsets

CLASSES = 32
PER_CLASS = 32
TOKENS = CLASSES * PER_CLASS
EDGE, RARE = 0, 1                          # beyond the text's ends; words without a token of their own
# Up to this number, the most common words are sent to every executor with
# their counts; the counts of all others are joined by word.
LISTED = 200_000
AROUND = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 8192
RATE = 0.1


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in UTF-8, one after the other, and the number of words of each text."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    # White space at either end of a text leaves an empty part there.
    full = pc.greater(pc.binary_length(flat), 0)
    before = offsets(full.to_numpy(zero_copy_only=False))
    sizes = np.diff(before[offsets(pc.fill_null(pc.list_value_length(parts), 0))])
    return flat.filter(full).cast(pa.binary()), sizes


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all documents, as (word in UTF-8, count)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(_words(batch.column(0))[0])
            yield pa.RecordBatch.from_arrays(found.flatten(), names=["word", "count"])
    return (docs.select(F.lower(text)).mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")).checkpoint())


def vocabulary(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """The listed words, and how often each number occurs.

    The numbers of the listed words start at 2, in their order.  Those below
    ``TOKENS`` are tokens.  ``RARE`` counts all words without one, whether
    listed or not.
    """
    top = counts.orderBy(F.desc("count"), "word").limit(TOKENS - 2).toPandas()
    sizes = counts.groupBy("count").agg(F.count("*").alias("n")).toPandas().sort_values("count", ascending=False)
    common = sizes["count"][sizes["n"].cumsum() <= LISTED]
    words = [bytes(w) for w in top["word"]]
    often = [0, int((sizes["count"] * sizes["n"]).sum() - top["count"].sum()), *top["count"]]
    often += [0] * (TOKENS - len(often))
    if len(common):
        listed, tokens = counts.filter(F.col("count") >= int(common.min())).toPandas(), set(words)
        for word, n in zip(map(bytes, listed["word"]), listed["count"]):
            if word not in tokens:
                words.append(word)
                often.append(n)
    return pa.array(words, pa.binary()), np.array(often, dtype=np.float64)


class WindowNetwork:
    """Weights of the network, and one pass of training or scoring over token arrays."""

    SHAPES = {"embed": (len(AROUND), TOKENS, WIDTH), "to_class": (WIDTH, CLASSES), "class_bias": (CLASSES,),
              "to_word": (CLASSES, WIDTH, PER_CLASS), "word_bias": (CLASSES, PER_CLASS)}

    def __init__(self, often: np.ndarray):
        """Start from the token frequencies, so that an untrained network is a unigram model."""
        rng = np.random.default_rng(0)
        often = often[:TOKENS]
        share = ((often + 1) / (often + 1).sum()).reshape(CLASSES, PER_CLASS)
        self.embed = rng.normal(0, 0.3, self.SHAPES["embed"]).astype(np.float32)
        self.to_class = np.zeros(self.SHAPES["to_class"], np.float32)
        self.to_word = np.zeros(self.SHAPES["to_word"], np.float32)
        self.class_bias = np.log(share.sum(axis=1)).astype(np.float32)
        self.word_bias = np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, k).ravel() for k in self.SHAPES])

    def load(self, flat: np.ndarray) -> WindowNetwork:
        at = 0
        for k, shape in self.SHAPES.items():
            n = int(np.prod(shape))
            setattr(self, k, flat[at:at + n].reshape(shape).astype(np.float32))
            at += n
        return self

    def pass_over(self, tokens: np.ndarray, train: bool = False) -> np.ndarray:
        """Log-probability of every token that is no edge, given its neighbours; trains along the way if asked.

        Texts are separated by two edge tokens, and two stand at either end.
        """
        targets = np.flatnonzero(tokens != EDGE)
        out = np.zeros(len(targets), np.float32)
        for i in range(0, len(targets), BATCH):
            out[i:i + BATCH] = self._step(tokens, targets[i:i + BATCH], train)
        return out

    def _step(self, tokens: np.ndarray, at: np.ndarray, train: bool) -> np.ndarray:
        group, word = np.divmod(tokens[at], PER_CLASS)
        order = _order(group)
        at, group, word = at[order], group[order], word[order]
        near = [tokens[at + d] for d in AROUND]
        hidden = np.tanh(sum(self.embed[k].take(t, axis=0) for k, t in enumerate(near)))
        rows = np.arange(len(at))
        p = _softmax(_columns(hidden, self.to_class, self.class_bias))
        score = np.log(p[rows, group])
        back = np.empty_like(hidden)
        if train:
            p[rows, group] -= 1
            back = p @ self.to_class.T
            self._move("to_class", hidden.T @ p)
            self._move("class_bias", p.sum(axis=0))
        bounds = np.searchsorted(group, np.arange(CLASSES + 1))
        present = np.flatnonzero(np.diff(bounds))
        to_word, word_bias = [], []
        for c in present:
            s = slice(bounds[c], bounds[c + 1])
            q = _softmax(_columns(hidden[s], self.to_word[c], self.word_bias[c]))
            own = rows[:bounds[c + 1] - bounds[c]]
            score[s] += np.log(q[own, word[s]])
            if train:
                q[own, word[s]] -= 1
                back[s] += q @ self.to_word[c].T
                to_word.append(hidden[s].T @ q)
                word_bias.append(q.sum(axis=0))
        if train:
            self._move("to_word", np.stack(to_word), present)
            self._move("word_bias", np.stack(word_bias), present)
            back *= 1 - hidden * hidden
            for k, t in enumerate(near):
                by = _order(t)
                first = np.flatnonzero(np.diff(t[by], prepend=-1))
                self._move("embed", np.add.reduceat(back.take(by, axis=0), first), (k, t[by[first]]))
        out = np.empty_like(score)
        out[order] = score
        return out

    def _move(self, name: str, gradient: np.ndarray, where=...) -> None:
        """One Adagrad step on a part of the weights."""
        if not hasattr(self, "_seen"):
            self._seen = {k: np.full(s, 1e-6, np.float32) for k, s in self.SHAPES.items()}
        seen = self._seen[name][where] + gradient * gradient
        self._seen[name][where] = seen
        getattr(self, name)[where] -= RATE * gradient / np.sqrt(seen)


def _order(numbers: np.ndarray) -> np.ndarray:
    """Stable order of token or class numbers; short integers are sorted in linear time."""
    return np.argsort(numbers.astype(np.int16), kind="stable")


def _columns(a: np.ndarray, b: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """``a @ b + bias`` stored column by column: the rows are short, so work along them is faster on whole columns."""
    out = b.T @ a.T
    out += bias[:, None]
    return out.T


def _softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return np.maximum(x, 1e-12, out=x)


def _tokens(texts: pa.Array, listed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts with edges between them, and the number of words of each."""
    words, sizes = _words(texts)
    # Words that are not listed have the index -1, which becomes RARE.
    numbers = pc.fill_null(pc.index_in(words, value_set=listed), -1).to_numpy() + 2
    flat = np.full(len(words) + 2 * len(sizes) + 2, EDGE, dtype=np.int32)
    flat[np.arange(len(words)) + np.repeat(np.arange(2, 2 * len(sizes) + 2, 2), sizes)] = numbers
    return flat, sizes


def train_network(docs: DataFrame, text: str = "text", rounds: int = 1,
                  counts: DataFrame | None = None) -> tuple[pa.Array, np.ndarray, WindowNetwork]:
    """Vocabulary and network trained on all documents, ``rounds`` times over.

    ``counts`` are those of ``count_words``, if known.
    """
    context = docs.sparkSession.sparkContext
    listed, often = vocabulary(count_words(docs, text) if counts is None else counts)
    network = WindowNetwork(often)
    for _ in range(rounds if often.sum() else 0):
        start = context.broadcast((listed, often, network.flat()))

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            listed, often, flat = start.value
            own, n = WindowNetwork(often).load(flat), 0
            for batch in batches:
                tokens, sizes = _tokens(batch.column(0), listed)
                own.pass_over(np.where(tokens < TOKENS, tokens, RARE), train=True)
                n += int(sizes.sum())
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([own.flat()], pa.list_(pa.float32()))],
                                                 names=["n", "weights"])
        copies = docs.select(F.lower(text)).mapInArrow(improve, "n long, weights array<float>")
        mean = (copies.select("n", F.posexplode("weights").alias("at", "w")).groupBy("at")
                .agg((F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("w")).orderBy("at").toPandas())
        network.load(mean["w"].to_numpy())
    return listed, often, network


def score_function(docs: DataFrame, listed: pa.Array, often: np.ndarray, network: WindowNetwork):
    """Column function text -> struct<n_tokens, log_likelihood, n_unlisted>.

    The summed log-probability of all words of the whole text, each given
    its neighbours; 0 tokens and 0.0 for a null text or one without a word.
    The ``n_unlisted`` words outside the list count as if they occurred once.
    """
    share = np.zeros(len(often))
    share[TOKENS:] = np.log(often[TOKENS:])
    share[[RARE, *range(TOKENS, len(often))]] -= np.log(max(often[RARE], 1))
    shared = docs.sparkSession.sparkContext.broadcast((listed, share, network))

    @F.arrow_udf("struct<n_tokens:long, log_likelihood:double, n_unlisted:long>")
    def score(texts: pa.Array) -> pa.Array:
        listed, share, network = shared.value
        tokens, sizes = _tokens(texts, listed)
        own = tokens[tokens != EDGE]
        each = network.pass_over(np.where(tokens < TOKENS, tokens, RARE)) + share[own]
        at = np.r_[0, np.cumsum(sizes)]
        ends, unlisted = np.r_[0, np.cumsum(each)], np.r_[0, np.cumsum(own == RARE)]
        return pa.StructArray.from_arrays([pa.array(sizes), *(pa.array(x[at[1:]] - x[at[:-1]]) for x in (ends, unlisted))],
                                          names=["n_tokens", "log_likelihood", "n_unlisted"])
    return lambda text: score(F.lower(text))


def document_scores(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rounds: int = 1) -> DataFrame:
    """Id, n_tokens and log_likelihood of every document, under a network trained on all of them.

    Every word counts with its own frequency, however rare it is.
    """
    counts = count_words(docs, text)
    listed, often, network = train_network(docs, text, rounds, counts)
    score = score_function(docs, listed, often, network)
    shared = docs.sparkSession.sparkContext.broadcast(listed)

    @F.arrow_udf("array<binary>")
    def unlisted(texts: pa.Array) -> pa.Array:
        words, sizes = _words(texts)
        rare = pc.is_null(pc.index_in(words, value_set=shared.value))
        before = offsets(rare.to_numpy(zero_copy_only=False))
        return list_array(words.filter(rare), np.diff(before[offsets(sizes)]))
    # Rows that share id and text have the same mean, so they need no telling apart.
    key = F.xxhash64(id_col, text).alias("_key")
    means = (docs.select(key, F.explode(unlisted(F.lower(text))).alias("word")).join(counts, "word")
             .groupBy("_key").agg(F.avg(F.log("count")).alias("_mean")))
    return (docs.select(id_col, key, score(text).alias("_s")).select(id_col, "_key", "_s.*").join(means, "_key", "left")
            .select(id_col, "n_tokens", (F.col("log_likelihood") + F.coalesce(F.col("_mean") * F.col("n_unlisted"), F.lit(0.0)))
                    .alias("log_likelihood")))
