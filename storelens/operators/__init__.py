"""Reusable relational building blocks: shared intermediate results of the
analyses, exact distributed ranking, order snapshots and change merging."""
