"""Reproducible synthetic values.

A value is drawn from a hash of the seed, a column name and the row key, so
reruns, retried tasks and any partitioning give the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def seeded_uniform(seed: int, name: str, *key: Column | str) -> Column:
    """Uniform in [0, 1): the first 8 hex digits of md5('<seed>:<name>:<key>') / 2**32.

    A multi-column key is joined with ':' in the given order.
    """
    parts = [F.col(k) if isinstance(k, str) else k for k in key]
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(name), *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(_TWO_POW_32)
