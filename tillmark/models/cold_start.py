"""Cold-start neighbors for products with no sales, based on catalog attributes.

A product's *traits* are the words in its name and description, its brand, category and price band.
*Rules* of the form "products with this trait tend to have that neighbor" are learned from products
with sales, and a new product gets the neighbors of its highest-scoring matching rules. There is no
pairwise product comparison, so the cost is linear in the size of the catalog text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import count_by_key, splittable
from tillmark.plans.parallel import ensure_parallelism, repartition_by_keys
from tillmark.plans.ranking import top_k
from tillmark.plans.scratch import materialize

# Pseudo-count added to each trait's product count, so that low-support rules score low.
RULE_SMOOTHING = 10

# Catalog columns that form a trait, alone or combined. The empty set matches all products.
TRAIT_COLUMN_SETS = (
    (),
    ("brand_id",),
    ("category_id",),
    ("price_band",),
    ("brand_id", "category_id"),
    ("brand_id", "price_band"),
)


def product_traits(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Return distinct (product_id, trait) rows. Price bands are log2 buckets of the mean price."""
    price_band_sql = "floor(log2(greatest(avg(sale_price), 1)))"
    price_bands = aggregate(variants, ["product_id AS id"], price_band=price_band_sql)
    text_sql = "lower(concat_ws(' ', name, description))"
    words_sql = rf"array_distinct(regexp_extract_all({text_sql}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0))"
    attributes_sql = ", ".join(
        f"to_json(struct({', '.join(columns)}))" for columns in TRAIT_COLUMN_SETS
    )
    return (
        ensure_parallelism(products)
        .join(price_bands, "id", "left")
        .selectExpr(
            "id AS product_id",
            f"explode(concat({words_sql}, array({attributes_sql}))) AS trait",
        )
    )


def learn_rules(
    traits: DataFrame, neighbors: DataFrame, k: int | None = None
) -> DataFrame:
    """Learn (trait, neighbor, score) rules from products with sales.

    ``score`` is the smoothed fraction of sold products with the trait that have the neighbor. If
    ``k`` is set, all votes are still counted but only the top ``k`` rules per trait are kept, which
    is all that ``apply_rules`` needs to return ``k`` neighbors.
    """
    neighbor_lists = aggregate(
        neighbors, ["item AS product_id"], neighbors="collect_list(neighbor)"
    )
    examples = repartition_by_keys(traits, "product_id").join(
        materialize(neighbor_lists), "product_id"
    )
    votes = aggregate(
        examples.selectExpr("trait", "explode(neighbors) AS neighbor"),
        ["trait", "neighbor"],
        votes="count(*)",
    )
    if k is not None:
        votes = top_k(votes, k, [desc("votes"), "neighbor"], ["trait"])
    rules = votes.join(count_by_key(examples, "trait", "holders"), "trait")
    score_sql = f"votes / (holders + {RULE_SMOOTHING}) AS score"
    return splittable(rules.selectExpr("trait", "neighbor", score_sql), "trait")


def apply_rules(traits: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return each product's top ``k`` neighbors as (product_id, rank, neighbor, score, because_of).

    A neighbor takes the score of its best rule, so only the top ``k`` rules per trait can affect
    the result. ``because_of`` is that rule's trait.
    """
    order_by = [desc("score"), "neighbor"]
    candidates = traits.join(
        splittable(top_k(rules, k, order_by, ["trait"]), "trait"), "trait"
    )
    best_matches = top_k(
        candidates, 1, [desc("score"), "trait"], ["product_id", "neighbor"]
    )
    return top_k(best_matches, k, order_by, ["product_id"]).selectExpr(
        "product_id", "rank", "neighbor", "score", "trait AS because_of"
    )
