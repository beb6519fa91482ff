"""Labelled rows for the document classifiers, split into folds by document id."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
MAX_LABELLED = 200_000


def fold(doc_id: str) -> Column:
    """crc32 of the id as text, modulo 5; fold 0 is held out from all training and fold 1 calibrates."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(FOLDS)).cast("int")


@dataclass(frozen=True)
class Labelled:
    """Sorted document ids with their labels (0 or 1) and folds."""

    ids: np.ndarray
    label: np.ndarray
    fold: np.ndarray

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label (-1 where there is none) and fold of each id."""
        if not len(self.ids):
            return np.full(len(ids), -1), np.zeros(len(ids), np.int64)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, self.label[at], -1), self.fold[at]


def labelled_rows(labels: DataFrame, label: str, doc_id: str = "doc_id", limit: int = MAX_LABELLED) -> Labelled:
    """At most `limit` labelled ids outside fold 0, chosen by a hash of the id.

    Rows without an id or label are left out; of several labels for one id the largest counts.
    """
    rows = labels.select(F.col(doc_id).cast("long").alias("id"), F.col(label).cast("int").alias("label"), fold(doc_id).alias("fold"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND fold != 0").groupBy("id", "fold").agg(F.max("label").alias("label"))
    found = rows.orderBy(F.xxhash64("id"), "id").limit(limit).toArrow()
    ids, label_, fold_ = (found.column(c).to_numpy().astype(np.int64) for c in ("id", "label", "fold"))
    order = np.argsort(ids)
    return Labelled(ids[order], label_[order], fold_[order])
