"""Relational building blocks over DataFrames: joins, de-duplication, top-k and rank, scans."""

from tessera.operators.joins import bounded_broadcast, dedup_on, join_default_label, remove_listed
from tessera.operators.ranking import argmax_row, competition_rank, top_k_per_group
from tessera.operators.scans import prefix_max_before, union_metrics

__all__ = [
    "bounded_broadcast", "dedup_on", "join_default_label", "remove_listed",
    "argmax_row", "competition_rank", "top_k_per_group",
    "prefix_max_before", "union_metrics",
]
