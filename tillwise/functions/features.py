"""Features of a client or typical client as a name -> text map column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_map(*names: str) -> Column:
    """A map from each feature name to its value as text, in the given order."""
    return F.create_map(*[x for n in names for x in (F.lit(n), F.col(n).cast("string"))])
