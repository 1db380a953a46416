"""A lookup join that stays balanced when one key holds a large share of the facts.

Facts are split across ``salts`` sub-keys by a hash of their own columns, and
each row of the lookup side (unique per key, dimension-sized) is repeated once
per sub-key. The join then runs on (key, sub-key): rows of a hot key go to
``salts`` different tasks instead of one, whatever the session's adaptive
settings. The lookup side grows by ``salts`` times, which is why it must be a
dimension; Spark may still broadcast it when it is measured small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_lookup(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                  how: str = "left", salts: int = DEFAULT_SALTS, salt_by: list[Column] | None = None) -> DataFrame:
    """Join ``facts`` to ``lookup`` on fact_key == lookup_key, spreading hot keys over ``salts`` tasks.

    ``lookup`` must hold each key at most once. ``salt_by`` picks the fact
    columns hashed into the sub-key (default: all of them), so a rerun assigns
    the same sub-keys. Returns the facts' columns plus the lookup's other columns.
    """
    hashed = salt_by if salt_by is not None else [F.col(c) for c in facts.columns]
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*hashed), F.lit(salts)).cast("int")).alias("_facts")
    spread = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).alias("_lookup")

    # By qualified name, as both sides may stem from one table.
    def of(side: str, column: str) -> Column:
        return F.col(f"{side}.`{column}`")

    cond = (of("_facts", fact_key) == of("_lookup", lookup_key)) & (of("_facts", "_salt") == of("_lookup", "_salt"))
    keep = [of("_facts", c) for c in facts.columns] + [
        of("_lookup", c) for c in lookup.columns if c != lookup_key and c not in facts.columns
    ]
    return salted_facts.join(spread, cond, how).select(*keep)
