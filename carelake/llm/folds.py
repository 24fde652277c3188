"""Train and held-out rows, told apart by a checksum of the document id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checksum_is(doc_id: str, folds: int, fold: int) -> Column:
    """True where crc32 of the id's text leaves ``fold``; a null id leaves nothing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
