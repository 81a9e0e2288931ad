"""Graph algorithms for category hierarchies, product affinity groups and co-purchase random walks."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.functions.numbers import money_sum
from tillmark.operators.lines import with_category_name
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import count_by_key, splittable
from tillmark.plans.parallel import run_concurrently
from tillmark.plans.scratch import materialize, release

# Target number of edges per slice of a node's adjacency list in a random walk.
EDGES_PER_SLICE = 100_000


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Return the transitive closure of the category hierarchy as (category_id, ancestor).

    Each category is paired with itself and all its ancestors in ``categories``. Every iteration
    doubles the depth covered. The loop ends when no new pairs are found, so cycles are safe.
    """
    self_and_parent = categories.selectExpr(
        "id AS category_id",
        "explode(array_distinct(array(id, parent_category_id))) AS ancestor",
    )
    pairs = self_and_parent.join(
        categories.selectExpr("id AS ancestor"), "ancestor", "left_semi"
    )
    pair_count = None
    while True:
        first_hop = pairs.selectExpr("category_id", "ancestor AS via")
        second_hop = pairs.selectExpr("category_id AS via", "ancestor")
        pairs = materialize(first_hop.join(second_hop, "via").drop("via").distinct())
        pair_count, previous_count = pairs.count(), pair_count
        if pair_count == previous_count:
            return pairs


def rollup_category_sales(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Roll up units, revenue and exact distinct buyers over each category and its descendants."""
    ancestors = category_ancestors(categories)
    customer_sales = aggregate(
        lines,
        ["category_id", "customer_id"],
        units="sum(units)",
        revenue=money_sum("line_total"),
    )
    subtree_sales = aggregate(
        customer_sales.join(ancestors, "category_id"),
        ["ancestor AS category_id"],
        units="sum(units)",
        revenue=money_sum("revenue"),
        buyers="count(DISTINCT customer_id)",
    )
    subtrees = aggregate(
        ancestors, ["ancestor AS category_id"], subtree_size="count(*)"
    )
    return (
        with_category_name(subtrees, categories)
        .join(subtree_sales, "category_id", "left")
        .fillna(0)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for ``links``, which must hold (node, other) in both directions.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member
    of its neighborhood with the lowest hash. The graph shrinks by a constant factor per iteration,
    regardless of its diameter, until no edges remain. The first iteration compares raw node ids,
    which immediately contracts a star centered on its lowest node. Each component is labeled with
    the id of an arbitrary member.
    """
    mappings = []
    remaining_edges = links
    endpoints = ("node", "other")
    for iteration in count():
        node_key, neighbor_key = (
            f"xxhash64({col}, {iteration})" if iteration else col for col in endpoints
        )
        representative = (
            f"IF(min({neighbor_key}) < {node_key}, min_by(other, {neighbor_key}), node)"
        )
        mappings.append(
            materialize(aggregate(remaining_edges, ["node"], component=representative))
        )
        contracted = materialize(
            remaining_edges.join(mappings[-1], "node")
            .join(mappings[-1].toDF("other", "other_component"), "other")
            .filter("component != other_component")
            .selectExpr("component AS node", "other_component AS other")
            .distinct()
        )
        if iteration:
            release(remaining_edges)
        remaining_edges = contracted
        if remaining_edges.isEmpty():
            break

    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def affinity_groups(items: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return (product_id, group_id, group_size, link_count) for every ``product_id`` in ``items``.

    Two products are linked if they are mutual neighbors. Each group is a connected component,
    labeled with its lowest product id.
    """
    both_directions = "stack(2, item, neighbor, neighbor, item) AS (node, other)"
    edge_counts = aggregate(
        neighbors.selectExpr(both_directions), ["node", "other"], votes="count(*)"
    )
    links = materialize(edge_counts.filter("votes = 2").drop("votes"))
    members = materialize(
        connected_components(links).join(
            count_by_key(links, "node", "link_count"), "node"
        )
    )
    groups = aggregate(
        members, ["component"], group_id="min(node)", group_size="count(*)"
    )
    assignments = members.join(splittable(groups, "component"), "component")
    return items.join(assignments, expr("product_id = node"), "left").selectExpr(
        "product_id",
        "coalesce(group_id, product_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "int(coalesce(link_count, 0)) AS link_count",
    )


def random_walk(
    purchases: DataFrame,
    target: int | None,
    steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Return (product_id, score), the distribution after a random walk with restart from ``target``.

    Each step moves to one of the product's buyers and then to one of their products, or restarts at
    the target with probability ``restart_prob``. Returns no rows if the target has no buyers.

    All steps form one query plan, so edges are shuffled once per direction and only the scores are
    shuffled at each step.
    """
    spark = purchases.sparkSession
    endpoints = ("product_id", "customer_id")
    to_buyers, to_products = run_concurrently(
        spark,
        [
            partial(_adjacency, purchases, *direction)
            for direction in (endpoints, endpoints[::-1])
        ],
    )

    def propagate(
        scores: DataFrame, adjacency: DataFrame, score_expr: str
    ) -> DataFrame:
        contributions = adjacency.join(splittable(scores, "node"), "node").selectExpr(
            "explode(others) AS node", "score / degree AS share"
        )
        return aggregate(contributions, ["node"], score=score_expr)

    # The target always receives contributions from its buyers, so it has a row for the restart term.
    is_target = "false" if target is None else f"node = {target}"
    with_restart = (
        f"{1 - restart_prob!r}D * sum(share) + IF({is_target}, {restart_prob!r}D, 0)"
    )
    scores = to_buyers.filter(is_target).selectExpr("node", "1D AS score").distinct()
    for _ in range(steps):
        scores = propagate(
            propagate(scores, to_buyers, "sum(share)"), to_products, with_restart
        )
    return scores.filter("score > 0").selectExpr("node AS product_id", "score")


def _adjacency(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Build (node, degree, others) adjacency lists, slicing high-degree nodes into multiple rows."""
    slice_expr = f"pmod(xxhash64({other}), degree DIV {EDGES_PER_SLICE} + 1) AS slice"
    slices = aggregate(
        splittable(edges.join(count_by_key(edges, node, "degree"), node), node),
        [f"{node} AS node", "degree", slice_expr],
        others=f"collect_list({other})",
    )
    return materialize(slices.drop("slice"))
