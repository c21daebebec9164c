"""Choose a bounded set of labelled documents, so that learning from them never moves the other texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_place(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends only on the values of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def sample_labels(labels: DataFrame, id_col: str, label_col: str, per_label: int) -> tuple[DataFrame, dict[int, float]]:
    """(``id_col``, ``label_col``) of about ``per_label`` rows with each of the labels 0 and 1, or of all there are.

    Rows are chosen by a hash of their id, so any order or split of the table gives the same ones.
    Rows without an id or a label are left out; an id with several labels counts once, with the highest.
    Also returns the share that was taken of each label.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
             .groupBy(id_col).agg(F.max(label_col).alias(label_col)))
    counts = {row[0]: row[1] for row in known.groupBy(label_col).count().collect()}
    shares = {label: min(1.0, per_label / counts[label]) if counts.get(label) else 0.0 for label in (0, 1)}
    chosen = hashed_place(id_col) < F.when(F.col(label_col) == 1, shares[1]).otherwise(shares[0])
    return known.where(chosen), shares
