"""Language identification by the nearest centroid.

A text becomes a vector of hashed character n-grams weighted by TF-IDF and
scaled to length 1.  Each language is described by several centroids, found by
clustering its labelled texts; a new text gets the language of the centroid
with the largest cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import shared_dir

SIZE = 1 << 13
ORDERS = (1, 2, 3)
CENTROIDS = 4
# Labelled texts learnt from, per language, taken in hash order of their ids.
MAX_TEXTS = 500
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed character n-grams of a whole text; None without a letter.

    Letters are lower-cased; everything else counts as one space between words.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    points = np.where(letter, points, np.uint32(32))
    keep = letter | np.r_[True, letter[:-1]]
    points = np.r_[np.uint32(32), points[keep], np.uint32(32)]
    counts, mixed = np.zeros(SIZE), np.zeros(len(points), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        mixed = mixed[:len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:] + np.uint32(n)
        if n in ORDERS:
            counts += np.bincount((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13), minlength=SIZE)
    return counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return (v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 10) -> np.ndarray:
    """Centroids of unit length by spherical k-means, started far apart; fewer for few vectors."""
    centres = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centres.append(vectors[np.argmin(np.max(vectors @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[nearest == i].mean(axis=0) for i in range(len(centres)) if (nearest == i).any()])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


@dataclass
class LanguageModel:
    """Centroids with the language and the widest accepted distance of each."""
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radius: np.ndarray


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
                    max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Fit centroids on at most ``max_texts`` labelled whole texts per language.

    Rows with a null id, text or language, or without a letter, teach nothing.
    The model takes some 100 KB per language.
    """
    shared_dir(labelled.sparkSession)
    ids = (labelled.filter(F.col(text).rlike(r"\p{L}")).select(F.col(id_col).alias("_id"), F.col(lang).alias("lang"))
           .dropna().withColumn("_h", F.xxhash64("_id")))
    # First within 64 parts of a language, then within what those leave.
    for parts in (["lang", F.pmod("_h", F.lit(64))], ["lang"]):
        ids = (ids.withColumn("_n", F.row_number().over(Window.partitionBy(*parts).orderBy("_h", "_id")))
               .filter(F.col("_n") <= max_texts))
    sample = (labelled.select(F.col(id_col).alias("_id"), F.col(text).alias("text"))
              .join(F.broadcast(ids.select("_id", "lang")), "_id").select("lang", "text").checkpoint())

    def counts_of(frame: pd.DataFrame) -> np.ndarray:
        found = [c for c in map(ngram_counts, frame["text"]) if c is not None]
        return np.array(found).reshape(-1, SIZE)

    def frequencies(frame: pd.DataFrame) -> pd.DataFrame:
        counts = counts_of(frame)
        return pd.DataFrame({"n": [len(counts)], "df": [(counts > 0).sum(axis=0).astype(float)]})
    seen = sample.groupBy("lang").applyInPandas(frequencies, "n long, df array<double>").toPandas()
    if not len(seen):
        return LanguageModel(np.ones(SIZE), np.zeros((0, SIZE), np.float32), [], np.zeros(0))
    idf = np.log((1 + seen["n"].sum()) / (1 + np.sum(seen["df"].tolist(), axis=0))) + 1

    def centroids(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = _vectors(counts_of(frame), idf)
        centres = cluster(vectors)
        near = vectors @ centres.T
        own = np.argmax(near, axis=1)
        radius = [float(1 - near[own == i, i].min()) if (own == i).any() else 0.0 for i in range(len(centres))]
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centroid": centres.tolist(), "radius": radius})
    found = (sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, radius double")
             .toPandas().sort_values(["lang", "radius"]))
    return LanguageModel(idf, np.array(found["centroid"].tolist(), np.float32), found["lang"].tolist(),
                         found["radius"].to_numpy())


def language_function(docs: DataFrame, model: LanguageModel):
    """Column function text -> struct<lang, score, accepted>.

    ``lang`` is the language of the nearest centroid and ``score`` the cosine
    with it, between 0 and 1.  ``accepted`` is false where the text lies
    farther from that centroid than every text learnt from, as one in an
    unknown language does.  A null text, or one without a letter, is ``und``
    with score 0 and not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string, score:double, accepted:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        m, out = shared.value, []
        for t in texts:
            counts = ngram_counts(t.as_py()) if m.languages else None
            if counts is None:
                out.append((UNDETERMINED, 0.0, False))
                continue
            near = m.centroids @ _vectors(counts[None, :], m.idf)[0]
            i = int(np.argmax(near))
            out.append((m.languages[i], min(1.0, max(0.0, float(near[i]))), bool(1 - near[i] <= m.radius[i] + 1e-6)))
        lang, score, accepted = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                           pa.array(accepted, pa.bool_())], names=["lang", "score", "accepted"])
    return identify
