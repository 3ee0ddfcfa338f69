"""Reusable DataFrame operators: top-one selection, campaign filters and key joins."""

from dunning.operators.selection import Order, asc, desc, top_one, best_struct, sort_key
from dunning.operators.filters import (
    overdue_population_rows,
    qualifying_positions,
    drop_header_rows,
    active_contract_rows,
)

__all__ = [
    "Order",
    "asc",
    "desc",
    "top_one",
    "best_struct",
    "sort_key",
    "overdue_population_rows",
    "qualifying_positions",
    "drop_header_rows",
    "active_contract_rows",
]
