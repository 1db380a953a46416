"""Which association rules apply to which baskets, as a join.

A rule applies to a basket that holds its whole antecedent, so the basket holds the antecedent's
rarest item too. Rules are indexed by that item and meet only the baskets that contain it; the
rest of the antecedent is checked where they meet. Rules that share an antecedent are matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import salted_lookup


def rule_index(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """One row per ``item``: the antecedents whose rarest item it is, each with its consequents.

    ``itemsets`` gives the frequency of single items; ties go to the smaller item.
    """
    singles = itemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), "freq")
    antecedents = rules.groupBy("antecedent").agg(F.collect_set("consequent").alias("consequents"))
    rarest = (
        antecedents.select("*", F.explode("antecedent").alias("item")).join(singles, "item")
        .groupBy("antecedent", "consequents").agg(F.min(F.struct("freq", "item"))["item"].alias("item"))
    )
    return rarest.groupBy("item").agg(F.collect_list(F.struct("antecedent", "consequents")).alias("rules"))


def _applies(items: str) -> Column:
    """Those of a row's ``rules`` whose antecedent is a subset of its items."""
    return F.filter("rules", lambda rule: F.size(F.array_except(rule["antecedent"], F.col(items))) == 0)


def matching_rules(baskets: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """The baskets (``basketId``, ``items``, others) once per item, with the ``rules`` indexed by
    that item that apply. With ``how`` 'left', items without rules stay, with null.

    An item on most baskets is spread over many tasks by a salted join.
    """
    held = baskets.withColumn("item", F.explode_outer("items"))
    return salted_lookup(held, index, "item", "item", how, salt_by=[F.col("basketId")]).withColumn(
        "rules", _applies("items")
    )


def recommended_items(baskets: DataFrame, index: DataFrame) -> DataFrame:
    """Per basket (``basketId``, ``items``), the distinct consequents of the rules that apply, minus
    its own items, ascending; an empty array when there are none."""
    consequents = F.flatten(F.transform("rules", lambda rule: rule["consequents"]))
    found = matching_rules(baskets, index, "left").groupBy("basketId").agg(
        F.first("items").alias("items"), F.flatten(F.collect_list(consequents)).alias("found")
    )
    return found.select("basketId", F.array_sort(F.array_except("found", "items")).alias("recommended"))


def rule_counts(baskets: DataFrame, index: DataFrame, by: str) -> DataFrame:
    """Per rule and value of ``by`` (a column of ``baskets``): the baskets that hold the antecedent
    (``antecedent_baskets``) and those that hold the consequent too (``rule_baskets``).

    Rules that never apply for a value have no row for it.
    """
    rules = matching_rules(baskets, index).select(by, "items", F.explode("rules").alias("rule"))
    single = rules.select(by, "items", "rule.antecedent", F.explode("rule.consequents").alias("consequent"))
    return single.groupBy(by, "antecedent", "consequent").agg(
        F.count(F.lit(1)).alias("antecedent_baskets"),
        F.count_if(F.array_contains("items", F.col("consequent"))).alias("rule_baskets"),
    )
