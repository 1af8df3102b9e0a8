"""Relational building blocks: ranking, pivots, merges and size-checked broadcasts."""
