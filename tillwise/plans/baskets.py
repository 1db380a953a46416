"""Basket analysis jobs: transactions, itemsets, rules, scores and ranks from a data folder.

Which cross-sell rules are worth the most? Baskets are mined for
frequent sets, each rule is scored by its consequent's profit times its confidence, and both
itemsets and rules are ranked consecutively.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import mining as M
from tillwise.plans.provenance import number_text, write_provenance
from tillwise.session import scratch_path
from tillwise.tables import read_table


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return M.basket_items(read_table(spark, folder, "purchases"))


def basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products and line count of every basket of the purchases."""
    return _transactions(spark, folder)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT) -> DataFrame:
    """Product sets held by at least ceil(min_support * baskets) baskets, with their counts."""
    return M.mine(_transactions(spark, folder), min_support).itemsets


def association_rules(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                      min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """Single-consequent rules with confidence freq(X and y) / freq(X) >= min_confidence."""
    return M.mine(_transactions(spark, folder), min_support, min_confidence).rules


def ranked_itemsets(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT) -> DataFrame:
    """Frequent itemsets as typical baskets: rank 0 is the most frequent."""
    return M.ranked_itemsets(frequent_itemsets(spark, folder, min_support))


def rule_relevance(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                   min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """Rules scored by the consequent product's profit times confidence."""
    rules = association_rules(spark, folder, min_support, min_confidence)
    return M.rule_relevance(rules, M.product_profits(read_table(spark, folder, "products")))


def ranked_rules(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                 min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """Rules ranked by relevance, the most profitable first."""
    return M.ranked_rules(rule_relevance(spark, folder, min_support, min_confidence))


def basket_recommendations(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                           min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """Per basket, the products that rules recommend and the basket does not hold yet."""
    tx = _transactions(spark, folder)
    return M.recommendations(M.mine(tx, min_support, min_confidence), tx)


def mining_summary(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                   min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """How many frequent itemsets and rules the analysis finds."""
    return M.mining_summary(M.mine(_transactions(spark, folder), min_support, min_confidence))


def rule_lift_report(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                     min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """Ranked rules with support and lift beside relevance.

    Relevance favours profitable consequents; lift above 1 shows the antecedent
    really raises the consequent's chance, so a popular consequent (such as a
    carrier bag) with a lift near 1 can be told apart from a true affinity.
    """
    mining = M.mine(_transactions(spark, folder), min_support, min_confidence)
    measured = M.rule_measures(mining)
    scored = M.rule_relevance(measured, M.product_profits(read_table(spark, folder, "products")))
    ranked = M.consecutive_rank(
        scored.join(measured.select("antecedent", "consequent", "support", "lift"), ["antecedent", "consequent"]),
        [F.desc_nulls_last("relevance"), F.asc("antecedent"), F.asc("consequent")],
    )
    return ranked.select("antecedent", "consequent", "confidence", "support", "lift", "relevance", "rank")


def mine_ranked(transactions: DataFrame, profits: DataFrame, min_support: float,
                min_confidence: float) -> tuple[DataFrame, DataFrame]:
    """Ranked itemsets and ranked, scored rules of a set of transactions.

    Both rankings reuse one mining pass and run at the same time.
    """
    mining = M.mine(transactions, min_support, min_confidence)
    with ThreadPoolExecutor(max_workers=2) as pool:
        itemsets = pool.submit(M.ranked_itemsets, mining.itemsets)
        rules = pool.submit(lambda: M.ranked_rules(M.rule_relevance(mining.rules, profits)))
        return itemsets.result(), rules.result()


def mine_ranked_rules(transactions: DataFrame, profits: DataFrame, min_support: float,
                      min_confidence: float) -> DataFrame:
    """Ranked, scored rules only (the itemsets are not ranked)."""
    mining = M.mine(transactions, min_support, min_confidence)
    return M.ranked_rules(M.rule_relevance(mining.rules, profits))


def write_basket_report(itemsets: DataFrame, rules: DataFrame, output_dir: str) -> None:
    """Write the itemsets table (rank, freq, size, items) and the rules table, replacing earlier output.

    The two writes are independent jobs over one mining pass and run together.
    """
    writes = [
        lambda: itemsets.select("rank", "freq", F.size("items").alias("size"), "items")
        .write.mode("overwrite").parquet(os.path.join(output_dir, "itemsets")),
        lambda: rules.select("antecedent", "consequent", "rank", "confidence", "relevance")
        .write.mode("overwrite").parquet(os.path.join(output_dir, "rules")),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        list(pool.map(lambda w: w(), writes))


def analyze_baskets(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                    min_confidence: float = M.DEFAULT_CONFIDENCE, output_dir: str | None = None) -> DataFrame:
    """Mine, score and rank; write itemsets, rules and provenance; return the ranked rules.

    Without ``output_dir`` the tables go to a new folder under the session's
    checkpoint folder.
    """
    output_dir = output_dir or scratch_path(spark, "basket-analysis")
    products = read_table(spark, folder, "products")
    purchases = read_table(spark, folder, "purchases")
    itemsets, rules = mine_ranked(M.basket_items(purchases), M.product_profits(products),
                                  min_support, min_confidence)
    write_basket_report(itemsets, rules, output_dir)
    write_provenance(spark, os.path.join(output_dir, "provenance"), "baskets", ["products", "purchases"],
                     {"support": number_text(min_support), "confidence": number_text(min_confidence)})
    return spark.read.parquet(os.path.join(output_dir, "rules")).select(
        "antecedent", "consequent", "confidence", "relevance", "rank"
    )


def sink_basket_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write the basket analysis tables and read the itemsets table back."""
    output_dir = output_dir or scratch_path(spark, "basket-report")
    analyze_baskets(spark, folder, output_dir=output_dir)
    return spark.read.parquet(os.path.join(output_dir, "itemsets"))


def _attribute_rules(spark: SparkSession, folder: str, attribute: str, min_support: float,
                     min_confidence: float) -> DataFrame:
    purchases = read_table(spark, folder, "purchases")
    products = read_table(spark, folder, "products")
    keyed, profits = M.attribute_items(purchases, products, attribute)
    return mine_ranked_rules(M.basket_items(keyed), profits, min_support, min_confidence)


def brand_level_rules(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                      min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """Ranked rules between brands bought together; a brand's profit is its products' mean."""
    return _attribute_rules(spark, folder, "brand", min_support, min_confidence)


def category_level_rules(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                         min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """Ranked rules between product categories; a category's profit is its products' mean."""
    return _attribute_rules(spark, folder, "category", min_support, min_confidence)


def raw_order_rules(spark: SparkSession, folder: str, min_support: float = M.DEFAULT_SUPPORT,
                    min_confidence: float = M.DEFAULT_CONFIDENCE, seed: int | None = None) -> DataFrame:
    """Ranked product rules straight from the raw order exports.

    Order lines are normalised into purchases and the product list into
    products (synthetic margins), ids as decimal text; then the baskets are
    mined, scored and ranked as in the basket analysis.
    """
    from tillwise.plans.etl import DEFAULT_SEED, products_from_raw, purchases_from_raw, read_raw

    seed = DEFAULT_SEED if seed is None else seed
    lines = purchases_from_raw(read_raw(spark, folder, "order_lines"), seed=seed).select(
        F.col("basketId").cast("string"), F.col("productId").cast("string")
    )
    products = products_from_raw(
        read_raw(spark, folder, "product_list"), read_raw(spark, folder, "aisles"),
        read_raw(spark, folder, "departments"), seed=seed,
    ).select(F.col("id").cast("string").alias("id"), "profit")
    return mine_ranked_rules(M.basket_items(lines), M.product_profits(products), min_support, min_confidence)


# ---------------------------------------------------------------- DuckDB SQL of the results
# Itemsets are enumerated level by level (every frequent set's prefix is frequent),
# deep enough that the last level is empty; each query's SQL is built from these parts.

_MAX_LEVEL = 12


def _itemsets_sql(transactions: str, support: float) -> str:
    levels = [
        "f1 AS (SELECT item FROM ti GROUP BY item HAVING count(*) >= (SELECT mc FROM mc))",
        "fi AS (SELECT ti.basketId, ti.item FROM ti JOIN f1 USING (item))",
        "c1 AS (SELECT basketId, [item] AS items FROM fi)",
        "l1 AS (SELECT items, count(*) AS freq FROM c1 GROUP BY items HAVING count(*) >= (SELECT mc FROM mc))",
    ]
    for k in range(2, _MAX_LEVEL + 1):
        levels.append(
            f"c{k} AS (SELECT c.basketId, list_append(c.items, f.item) AS items FROM c{k - 1} c "
            f"JOIN l{k - 1} USING (items) JOIN fi f ON f.basketId = c.basketId AND f.item > c.items[-1])"
        )
        levels.append(
            f"l{k} AS (SELECT items, count(*) AS freq FROM c{k} GROUP BY items "
            f"HAVING count(*) >= (SELECT mc FROM mc))"
        )
    union = " UNION ALL ".join(f"SELECT items, freq FROM l{k}" for k in range(1, _MAX_LEVEL + 1))
    return (
        f"tx AS ({transactions}),\n"
        "n AS (SELECT count(*) AS n FROM tx),\n"
        f"mc AS (SELECT CAST(ceil({support} * n) AS BIGINT) AS mc FROM n),\n"
        "ti AS (SELECT basketId, unnest(items) AS item FROM tx),\n"
        + ",\n".join(levels)
        + f",\nitemsets AS ({union})"
    )


def _rules_sql(confidence: float) -> str:
    return (
        "zy AS (SELECT items AS z, freq, unnest(items) AS y FROM itemsets WHERE len(items) >= 2),\n"
        "rules AS (SELECT list_filter(z, lambda x: x <> y) AS antecedent, y AS consequent,\n"
        "  CAST(zy.freq AS DOUBLE) / i.freq AS confidence\n"
        "  FROM zy JOIN itemsets i ON i.items = list_filter(z, lambda x: x <> y)\n"
        f"  WHERE CAST(zy.freq AS DOUBLE) / i.freq >= {confidence})"
    )


_PRODUCT_TRANSACTIONS = (
    "SELECT basketId, list_sort(list_distinct(list(productId))) AS items FROM purchases "
    "WHERE basketId IS NOT NULL GROUP BY basketId"
)
_PRODUCT_PROFITS = "profits AS (SELECT id AS item, profit FROM products)"


def _attribute_parts(attribute: str) -> tuple[str, str]:
    attr = (
        f"SELECT id, CASE WHEN lower(trim({attribute})) <> '' THEN lower(trim({attribute})) END AS item, "
        "profit FROM products"
    )
    transactions = (
        "SELECT p.basketId, coalesce(list_sort(list_distinct(list(a.item) FILTER (WHERE a.item IS NOT NULL))), []) "
        "AS items FROM (SELECT DISTINCT basketId, productId FROM purchases WHERE basketId IS NOT NULL) p "
        f"LEFT JOIN ({attr}) a ON p.productId = a.id GROUP BY p.basketId"
    )
    profits = f"profits AS (SELECT item, avg(profit) AS profit FROM ({attr}) WHERE item IS NOT NULL GROUP BY item)"
    return transactions, profits


_RAW_TRANSACTIONS = (
    "SELECT CAST(order_id AS VARCHAR) AS basketId, "
    "list_sort(list_distinct(list(CAST(product_id AS VARCHAR)))) AS items FROM order_lines GROUP BY order_id"
)
_RAW_PROFITS = (
    "profits AS (SELECT CAST(product_id AS VARCHAR) AS item, "
    "('0x' || substr(md5(concat_ws(':', '0', 'profit', CAST(product_id AS VARCHAR))), 1, 8))::BIGINT "
    "/ 4294967296.0 AS profit FROM product_list)"
)

_RANKED_RULES = (
    "SELECT antecedent, consequent, confidence, relevance,\n"
    "  row_number() OVER (ORDER BY relevance DESC NULLS LAST, antecedent, consequent) - 1 AS rank\n"
    "FROM (SELECT r.antecedent, r.consequent, r.confidence, p.profit * r.confidence AS relevance\n"
    "      FROM rules r LEFT JOIN profits p ON p.item = r.consequent)"
)


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_S, _C = M.DEFAULT_SUPPORT, M.DEFAULT_CONFIDENCE

BASKET_ITEMS_SQL = (
    "SELECT basketId, list_sort(list_distinct(list(productId))) AS items, count(productId) AS k "
    "FROM purchases WHERE basketId IS NOT NULL GROUP BY basketId"
)

FREQUENT_ITEMSETS_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S)) + "SELECT items, freq FROM itemsets"

RANKED_ITEMSETS_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S)) + (
    "SELECT items, freq, row_number() OVER (ORDER BY freq DESC, items) - 1 AS rank FROM itemsets"
)

SINK_BASKET_REPORT_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S)) + (
    "SELECT row_number() OVER (ORDER BY freq DESC, items) - 1 AS rank, freq, CAST(len(items) AS INTEGER) AS size, "
    "items FROM itemsets"
)

ASSOCIATION_RULES_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S), _rules_sql(_C)) + (
    "SELECT antecedent, consequent, confidence FROM rules"
)

RULE_RELEVANCE_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S), _rules_sql(_C), _PRODUCT_PROFITS) + (
    "SELECT r.antecedent, r.consequent, r.confidence, p.profit, p.profit * r.confidence AS relevance "
    "FROM rules r LEFT JOIN profits p ON p.item = r.consequent"
)

RANKED_RULES_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S), _rules_sql(_C), _PRODUCT_PROFITS) + _RANKED_RULES

MINING_SUMMARY_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S), _rules_sql(_C)) + (
    "SELECT (SELECT count(*) FROM itemsets) AS itemsets, (SELECT count(*) FROM rules) AS rules"
)

BASKET_RECOMMENDATIONS_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S), _rules_sql(_C)) + (
    "SELECT t.basketId, coalesce(list_sort(list_distinct(list(r.consequent) FILTER (WHERE r.consequent IS NOT NULL))), []) "
    "AS recommended FROM tx t LEFT JOIN rules r ON list_has_all(t.items, r.antecedent) "
    "AND NOT list_contains(t.items, r.consequent) GROUP BY t.basketId"
)

_BRAND_TX, _BRAND_PROFITS = _attribute_parts("brand")
BRAND_LEVEL_RULES_SQL = _with(_itemsets_sql(_BRAND_TX, _S), _rules_sql(_C), _BRAND_PROFITS) + _RANKED_RULES

_CATEGORY_TX, _CATEGORY_PROFITS = _attribute_parts("category")
CATEGORY_LEVEL_RULES_SQL = _with(_itemsets_sql(_CATEGORY_TX, _S), _rules_sql(_C), _CATEGORY_PROFITS) + _RANKED_RULES

RAW_ORDER_RULES_SQL = _with(_itemsets_sql(_RAW_TRANSACTIONS, _S), _rules_sql(_C), _RAW_PROFITS) + _RANKED_RULES

RULE_LIFT_REPORT_SQL = _with(_itemsets_sql(_PRODUCT_TRANSACTIONS, _S), _rules_sql(_C), _PRODUCT_PROFITS) + (
    "SELECT r.antecedent, r.consequent, r.confidence,\n"
    "  z.freq / (SELECT n FROM n) AS support,\n"
    "  r.confidence / (y.freq / (SELECT n FROM n)) AS lift,\n"
    "  p.profit * r.confidence AS relevance,\n"
    "  row_number() OVER (ORDER BY p.profit * r.confidence DESC NULLS LAST, r.antecedent, r.consequent) - 1 AS rank\n"
    "FROM rules r\n"
    "JOIN itemsets z ON z.items = list_sort(list_append(r.antecedent, r.consequent))\n"
    "JOIN itemsets y ON y.items = [r.consequent]\n"
    "LEFT JOIN profits p ON p.item = r.consequent"
)
