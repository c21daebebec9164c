"""Learn what good text looks like from trusted examples and unlabelled web text alone.

No bad examples are needed.  Unlabelled text is a mixture of good and bad, and the share of
good text in it, the class prior, is estimated first: a model that tells the trusted texts
from the rest ranks all texts, and where that ranking is purest, the unlabelled texts hold no
more of the top than their good ones explain.  The final model minimises the unbiased risk of
positive and unlabelled data, whose part for bad text is kept from falling below zero, since a
risk cannot be negative and a model that makes it so has learned the trusted texts by heart.

Texts are described by how often each kind of character follows each other one, and by how
much they repeat words and lines, in no particular language.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.labelled_samples import hashed_place, sample_labels
from galley.llm.text_batches import with_text_columns

# Kinds of characters, by their UTF-8 bytes; all bytes named nowhere are of kind 0.
_KINDS = (b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",",
          b"!?", b":;", b"'\"`", b"()[]{}", b"<>|", b"#*$%&", b"-_/\\=+~^@", bytes(range(128, 256)))
_KIND_OF = bytes(next((k for k, chars in enumerate(_KINDS, 1) if byte in chars), 0) for byte in range(256))
_SIDE = len(_KINDS) + 1
FEATURES = _SIDE * _SIDE + 6


def describe(text: str) -> np.ndarray:
    """The ``FEATURES`` numbers that describe a text; an empty one has zeros."""
    found = np.zeros(FEATURES, dtype=np.float32)
    raw = text.encode()
    words = raw.split()
    if not words:
        return found
    kinds = np.frombuffer(raw.translate(_KIND_OF), dtype=np.uint8)
    pairs = np.bincount(kinds[:-1] * np.int64(_SIDE) + kinds[1:], minlength=_SIDE * _SIDE)
    found[:-6] = np.sqrt(pairs / len(raw))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    count = len(words)
    found[-6:] = (np.log(count), np.log(len(raw) / count), len(set(words)) / np.sqrt(count),
                  sum(map(bytes.__eq__, words, words[1:])) / count, len(set(lines)) / len(lines),
                  np.log(count / len(lines)))
    return found


@dataclass(frozen=True)
class QualityModel:
    """A linear model of described texts, and the share of good texts it was fitted with."""

    weights: np.ndarray
    intercept: float
    prior: float

    def score(self, described: np.ndarray) -> np.ndarray:
        return _chance(described @ self.weights + self.intercept)


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def minimise_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.03,
                  decay: float = 1e-3) -> np.ndarray:
    """Weights, the intercept last, with the least non-negative risk on standardised rows.

    The risk of calling good text bad is measured on ``good``.  That of calling bad text good is
    what ``unlabelled`` shows, less the part that its good texts explain.  Where this difference is
    negative, the step goes back up until it no longer is.
    """
    good, unlabelled = (np.column_stack([rows, np.ones(len(rows), rows.dtype)]) for rows in (good, unlabelled))
    weights = np.zeros(good.shape[1], good.dtype)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_good, at_unlabelled = good @ weights, unlabelled @ weights
        called_good = good.T @ _chance(at_good) / len(good)
        bad_slope = unlabelled.T @ _chance(at_unlabelled) / len(unlabelled) - prior * called_good
        bad_risk = np.logaddexp(0, at_unlabelled).mean() - prior * np.logaddexp(0, at_good).mean()
        good_slope = prior * (called_good - good.mean(axis=0))
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += decay * weights[:-1]
        # Adam: steps of a size that suits each weight.
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, from the scores of texts that no model was fitted to.

    Above any score lie at least the unlabelled texts that are good: their share there, divided by that of
    the trusted texts, bounds the prior from above.  The least bound counts, with room for chance.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.95, 60))
    above_good = np.array([(good >= cut).mean() for cut in cuts])
    above_unlabelled = np.array([(unlabelled >= cut).mean() for cut in cuts])
    room = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = int(np.argmin((above_unlabelled + room) / above_good))
    return float(np.clip(above_unlabelled[best] / above_good[best], 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """A model from described texts: trusted good ones, and unlabelled ones."""
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, unlabelled = ((rows - centre) / scale for rows in (good, unlabelled))
    ranking = minimise_risk(good[::2], unlabelled[::2], 0.5)
    prior = estimate_prior(good[1::2] @ ranking[:-1], unlabelled[1::2] @ ranking[:-1])
    found = minimise_risk(good, unlabelled, prior)
    weights = found[:-1] / scale
    return QualityModel(weights, float(found[-1] - centre @ weights), prior)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", good_rows: int = 5_000, unlabelled_rows: int = 10_000) -> QualityModel | None:
    """Learn from the documents that ``labels`` marks 1 and from any documents of ``docs``.

    About ``good_rows`` and ``unlabelled_rows`` documents are used, chosen by a hash of their ids.
    Labels other than 1 are ignored.  With fewer than two texts of either sort there is no model.
    """
    trusted, _ = sample_labels(labels.where(F.col(label_col) == 1), id_col, label_col, good_rows)
    share = min(1.0, unlabelled_rows / max(docs.count(), 1))
    # Bounded by good_rows, so it can be sent to every task and no text is shuffled.
    marked = docs.select(id_col, text_col).join(F.broadcast(trusted.select(id_col, F.lit(True).alias("_good"))), id_col, "left")
    marked = (marked.withColumn("_any", hashed_place(id_col, F.lit("unlabelled")) < share)
              .where(F.col("_any") | F.col("_good")))

    def start():
        return lambda texts: [pa.array([describe(t) for t in texts], pa.list_(pa.float32()))]

    rows = with_text_columns(marked, ["_good", "_any"], "described array<float>", text_col, start).toArrow()
    described = rows.column("described").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    good, unlabelled = (described[rows.column(c).fill_null(False).to_numpy()] for c in ("_good", "_any"))
    return fit(good, unlabelled) if min(len(good), len(unlabelled)) > 1 else None


def score_documents(docs: DataFrame, model: QualityModel | None, columns: Sequence[str],
                    text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with score, the chance from 0 to 1 that a text is good.

    A null text scores like an empty one, and without a model every score is 0.5.  Null ids,
    repeated rows and empty tables pass through, and a column named score is replaced.
    """
    def start() -> Callable[[list[str]], list[pa.Array]]:
        def score(texts: list[str]) -> list[pa.Array]:
            if model is None:
                return [pa.array([0.5] * len(texts), pa.float64())]
            return [pa.array(model.score(np.array([describe(t) for t in texts]).reshape(-1, FEATURES)), pa.float64())]
        return score

    return with_text_columns(docs, columns, "score double", text_col, start)
