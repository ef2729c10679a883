"""Envelope lines 'tag TAB text TAB date': splitting, validation and reasons for rejection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import loose_date


def fields(value: Column | str = "value") -> Column:
    """The TAB-separated fields of a line, trailing empty fields kept."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, "\t", -1)


def rejection_reason(value: Column | str = "value") -> Column:
    """'empty', 'too_few_fields' or 'too_many_fields'; null for a valid three-field line."""
    v = F.col(value) if isinstance(value, str) else value
    n = F.size(fields(v))
    return (F.when(v.isNull() | (v == ""), "empty")
            .when(n < 3, "too_few_fields")
            .when(n > 3, "too_many_fields"))


def split_envelopes(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): valid lines parsed into tag, text, ingest_date; rejected with a reason.

    The two outputs are complementary filters of the same input, so a bad line
    never stops the rest of its batch.
    """
    f = fields("value")
    valid = (lines.where(F.size(f) == 3)
             .select(*keep, F.get(f, 0).alias("tag"), F.get(f, 1).alias("text"),
                     loose_date(F.get(f, 2)).alias("ingest_date")))
    rejected = (lines.withColumn("reason", rejection_reason("value"))
                .where(F.col("reason").isNotNull()))
    return valid, rejected
