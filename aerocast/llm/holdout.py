"""Which documents may teach a classifier, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in four never teaches a model, so that its predictions can be judged."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label (all rows of a rarer one), chosen by a hash of ``key``.

    The share to keep is worked out from the class counts, so the sample has the same size for any input.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    keep = F.lit(False)
    for value, n in counts.items():
        bar = int(min(1.0, per_class / n) * 1_000_000)
        keep = keep | ((F.col(label) == F.lit(value)) & (F.pmod(F.xxhash64(key), F.lit(1_000_000)) < bar))
    return rows.where(keep)
