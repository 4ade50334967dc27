"""Toxicity by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Every n-gram's share of toxic and of other labelled texts is counted over all
labelled rows.  The log of the ratio of both shares scales the n-gram's
presence feature, so the classifier starts from the naive Bayes evidence and
only has to weigh it.  The n-grams that tell the classes apart most surely
are kept as features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.linear import LOGISTIC, fit_linear
from tidewatch.llm.ngrams import hashed_ngrams
from tidewatch.llm.stored import stored

SIZES, BITS = (3, 5, 7), 20
FEATURES = 4096  # n-grams kept
PENALTY = 3e-3
TRAIN_ROWS = 6000  # labelled rows the weights are fitted on; the n-gram counts cover all of them


@dataclass
class ToxicityModel:
    """`place` gives the feature of each n-gram bucket, `len(weights)` for none."""

    place: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        margin = self.offset + present(text, self.place, len(self.weights)) @ self.weights
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def present(text: str | None, place: np.ndarray, features: int) -> np.ndarray:
    """Which features occur in the text."""
    seen = np.zeros(features + 1, bool)
    for buckets in hashed_ngrams(text, SIZES, BITS):
        seen[place[buckets]] = True
    return seen[:features]


def fit_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic",
                       train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from rows with a label of 0 or 1; a null text counts as empty.

    Without labels of both classes the model gives every text the same score.
    """
    # Read twice, so texts are joined with their labels only once.
    rows = stored(labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"),
                                  F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)"), "labelled")
    every = 1 << BITS
    counts = np.zeros((2, every + 1))
    counted = (rows.mapInPandas(_count_texts, "toxic int, bucket int, texts long").groupBy("toxic", "bucket")
               .agg(F.sum("texts").alias("texts")).toArrow())
    counts[counted["toxic"].to_numpy(), counted["bucket"].to_numpy()] = counted["texts"].to_numpy()
    total, counts = counts[:, every:], counts[:, :every]
    shares = (counts + 1) / (total + 2)
    spread = np.sqrt((counts.sum(axis=0) + 1) / (total.sum() + 2) * (1 / (total + 1)).sum())
    top = np.argsort(-np.abs(shares[1] - shares[0]) / spread, kind="stable")[:FEATURES]
    ratios = np.log(shares[1] / shares[0])[top]
    place = np.full(every, FEATURES, np.int16)
    place[top] = np.arange(FEATURES)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(present(t, place, FEATURES)).tobytes() for t in texts])

    share = min(1.0, train_rows / max(total.sum(), 1))
    fitted = (rows.where(F.rand(seed=7) < share).select("toxic", packed("text").alias("features")).collect())
    bits = np.frombuffer(b"".join(r["features"] for r in fitted), np.uint8).reshape(len(fitted), FEATURES // 8)
    weights, offset = fit_linear(np.unpackbits(bits, axis=1).astype(np.float32) * ratios.astype(np.float32),
                                 np.array([r["toxic"] == 1 for r in fitted], bool), LOGISTIC, penalty=PENALTY)
    return ToxicityModel(place, weights * ratios, offset)


def _count_texts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each class, how many texts have each bucket; the bucket after the last counts all texts."""
    counts = np.zeros((2, (1 << BITS) + 1), np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen = np.zeros((1 << BITS) + 1, bool)
            seen[-1] = True
            for buckets in hashed_ngrams(text, SIZES, BITS):
                seen[buckets] = True
            counts[toxic, np.flatnonzero(seen)] += 1
    toxic, bucket = np.nonzero(counts)
    yield pd.DataFrame({"toxic": toxic, "bucket": bucket, "texts": counts[toxic, bucket]})


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that each text is toxic; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.col(text)))
