"""Sum and ratio expressions. Division by zero returns null instead of raising an error."""

from __future__ import annotations

MONEY = "decimal(14,2)"
MONEY_SUM = "decimal(24,2)"
QUANTITY_SUM = "decimal(24,3)"


def money_sum(amount: str) -> str:
    """Sum monetary amounts as an exact decimal, returning 0 if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_SUM})"


def ratio(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator`` as a double."""
    return f"try_divide(double({numerator}), double({denominator}))"


def mean_amount(total: str, count: str) -> str:
    """Compute a mean from a decimal total and a count, for use in ranking.

    Dividing before casting to double ensures that equal means (0.30 / 3 and 0.10 / 1) produce the
    same value and rank as ties.
    """
    return f"double(try_divide({total}, {count}))"


def cosine_similarity(overlap: str, size_a: str, size_b: str) -> str:
    """Compute the cosine similarity of two sets from their sizes and intersection size.

    The square root is taken last, so mathematically equal scores produce the same double and tie.
    """
    return f"sqrt({ratio(f'double({overlap}) * {overlap}', f'double({size_a}) * {size_b}')})"
