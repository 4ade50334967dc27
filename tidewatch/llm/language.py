"""Language identification in two steps: the family first, then the language within it.

Texts become unit vectors of hashed character n-gram frequencies.  At both
levels one linear support vector machine separates each pair of classes, and
the class that wins most of its pairs is predicted.  Related languages are
thus told apart by machines that saw only these languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.linear import HINGE, fit_linear
from tidewatch.llm.ngrams import hashed_ngrams

UNKNOWN = "und"
TRAIN_ROWS = 3000  # labelled rows fitted on, over all languages
SIZES, BITS = (1, 2, 3), 12

#: Families of common languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ca": "romance", "ro": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic", "bg": "slavic",
}


def features(texts: Iterable[str | None]) -> np.ndarray:
    """A unit vector of square-rooted n-gram counts for each text; zero for an empty one."""
    rows = []
    for text in texts:
        counts = np.zeros(1 << BITS)
        for buckets in hashed_ngrams(text, SIZES, BITS):
            counts += np.bincount(buckets, minlength=1 << BITS)
        rows.append(np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32))
    return np.array(rows, np.float32).reshape(-1, 1 << BITS)


@dataclass
class OneVersusOne:
    """One separating plane for each pair of classes."""

    classes: list[str]
    planes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> OneVersusOne:
        classes = sorted(set(labels))
        planes, offsets = [], []
        for a, b in combinations(classes, 2):
            of_pair = (labels == a) | (labels == b)
            plane, offset = fit_linear(rows[of_pair], labels[of_pair] == a, HINGE)
            planes.append(plane.astype(np.float32))
            offsets.append(offset)
        return cls(classes, np.array(planes, np.float32).reshape(-1, rows.shape[1]), np.array(offsets))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most wins (then the larger margins) and its least margin over another."""
        n = len(self.classes)
        margins = np.full((len(rows), n, n), np.inf)
        for (a, b), margin in zip(combinations(range(n), 2), (rows @ self.planes.T + self.offsets).T):
            margins[:, a, b], margins[:, b, a] = margin, -margin
        wins = (margins > 0).sum(axis=2) + np.tanh(margins.min(axis=2)) / 4
        best = wins.argmax(axis=1)
        return np.array(self.classes, object)[best], margins.min(axis=2)[np.arange(len(rows)), best]


@dataclass
class LanguageModel:
    families: OneVersusOne
    within: dict[str, OneVersusOne]

    def predict(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each text."""
        rows = features(texts)
        family, margin = self.families.predict(rows)
        language = np.full(len(rows), UNKNOWN, object)
        for name, machines in self.within.items():
            chosen = family == name
            if chosen.any():
                language[chosen], closer = machines.predict(rows[chosen])
                margin[chosen] = np.minimum(margin[chosen], closer)
        return language, 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       families: Mapping[str, str] = FAMILIES, train_rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """Learn from rows that have a language and a text; None if there are none.

    About `train_rows` distinct texts are fitted on at most, spread evenly over
    the languages and picked by a hash of the text.
    """
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([features([t]).tobytes() for t in texts])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text <> '' and lang is not null")
    sizes = {r["lang"]: r["texts"] for r in rows.groupBy("lang")
             .agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, texts in sizes.items()
                           for x in (name, min(1.0, train_rows / len(sizes) / max(texts, 1)))])
    picked = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
              .select("lang", packed("text").alias("features")).collect())
    labels = np.array([r["lang"] for r in picked], object)
    features_of = np.frombuffer(b"".join(r["features"] for r in picked), np.float32).reshape(len(labels), -1)
    family = np.array([families.get(x, x) for x in labels], object)
    return LanguageModel(OneVersusOne.fit(features_of, family),
                         {f: OneVersusOne.fit(features_of[family == f], labels[family == f]) for f in set(family)})


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", name: str = "lang_pred",
                  score: str = "lang_score") -> DataFrame:
    """Add the predicted language and its confidence.

    A text that is null or has no letter gets `und` with score 0, and so does
    every text if there is no model.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        language, confidence = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        lettered = np.flatnonzero([bool(t) and any(map(str.isalpha, t)) for t in texts]) if model else np.array([], int)
        for at in range(0, len(lettered), 256):
            part = lettered[at:at + 256]
            language[part], confidence[part] = model.predict(texts.iloc[part])
        return pd.DataFrame({"lang": language, "score": confidence})

    added = docs.withColumn("_language", predict(F.col(text)))
    return added.withColumns({name: F.col("_language.lang"), score: F.col("_language.score")}).drop("_language")
