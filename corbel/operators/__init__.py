"""Reusable operators composed from DataFrame calls."""

from corbel.operators.relational import cogroup, members, nest, top_k, unmatched_rows

__all__ = ["cogroup", "members", "nest", "top_k", "unmatched_rows"]
