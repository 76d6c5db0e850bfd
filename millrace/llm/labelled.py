"""A bounded choice of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on (about; chosen by a hash of the id).
LABELLED_DOCUMENTS = 50_000

FOLDS = 5


def fold(id_col: str) -> Column:
    """Fold 0 to 4 of a document; fold 0 is held out from all fitting."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(FOLDS))


def labelled(documents: DataFrame, labels: DataFrame, label: str, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Text, ``label`` (0 or 1) and ``fold`` of about ``most`` labelled documents outside fold 0.

    The choice depends on the ids alone, so it is the same in every run. The
    chosen labels number about ``most`` whatever the size of the table, which
    bounds what is broadcast to the scan of the documents.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label"), fold("doc_id").alias("fold"))
    usable = usable.filter(F.col("label").isin(0, 1) & (F.col("fold") != 0))
    share = min(1.0, most / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "fold")
