"""Detection of duplicate and near-duplicate product names, which affect demand grouped by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.plans.grouping import aggregate


def duplicate_names(products: DataFrame) -> DataFrame:
    """Return (name, id_count, min_id) for each name shared by multiple products (exact match)."""
    name_counts = aggregate(products, ["name"], id_count="count(*)", min_id="min(id)")
    return name_counts.filter("id_count > 1")


def near_duplicate_names(products: DataFrame) -> DataFrame:
    """Return all pairs of names within edit distance 1, ignoring case and surrounding spaces.

    Avoids a cross join by using each name's single-character deletions as join keys. Two names
    differ by a substitution if deleting the same position makes them equal, and by an insertion
    if one is a deletion of the other. Every join match is a result, so the cost scales with the
    output size.
    """
    # Position 0 deletes nothing and keeps the full name.
    deletion_index = (
        aggregate(products, ["name"], id="min(id)")
        .selectExpr("lower(trim(name)) AS plain", "struct(name, id) AS entry")
        .selectExpr("*", "explode(sequence(0, length(plain))) AS gap")
        .selectExpr(
            "*", "xxhash64(left(plain, gap - 1) || substr(plain, gap + 1)) AS rest"
        )
    )
    lookup_keys = deletion_index.withColumn(
        "gap", expr("explode(array_distinct(array(gap, 0)))")
    )
    return (
        lookup_keys.alias("a")
        .join(deletion_index.alias("b"), ["gap", "rest"])
        .filter("IF(gap = 0, a.entry != b.entry, a.plain < b.plain)")
        .selectExpr(
            "least(a.entry, b.entry).name AS name_a",
            "greatest(a.entry, b.entry).name AS name_b",
            "levenshtein(a.plain, b.plain, 1) AS distance",
            "least(a.entry, b.entry).id AS id_a",
            "greatest(a.entry, b.entry).id AS id_b",
        )
        .filter("distance >= 0")
        .distinct()
    )
