"""Required-field checks: split rows into valid ones and rejects with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields a normalised user must carry to be loaded, in report order.
REQUIRED_USER_FIELDS = ["city", "gender", "email_domain"]


def missing_fields(required: list[str]):
    """Comma-joined names of the required columns that are NULL (empty when none)."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def split_required(
    rows: DataFrame, required: list[str] = REQUIRED_USER_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows + ``missing_fields``). Only NULL counts as missing."""
    any_missing = F.lit(False)
    for c in required:
        any_missing = any_missing | F.col(c).isNull()
    valid = rows.where(~any_missing)
    rejected = rows.where(any_missing).withColumn("missing_fields", missing_fields(required))
    return valid, rejected
