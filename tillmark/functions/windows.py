"""Helpers for building SQL window clauses."""

from __future__ import annotations

from collections.abc import Sequence


def over(
    partition_keys: Sequence[str], order_by: str = "", preceding: int | None = None
) -> str:
    """Build an OVER clause; ``preceding`` limits the frame to N rows before the current row."""
    clauses = [
        f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else "",
        f"ORDER BY {order_by}" if order_by else "",
        f"ROWS BETWEEN {preceding} PRECEDING AND 1 PRECEDING" if preceding else "",
    ]
    return f"OVER ({' '.join(clauses)})"
