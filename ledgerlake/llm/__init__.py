"""Operators for preparing text corpora: scoring, filtering, deduplication,
tokenisation, packing, archives and vector search, all as Spark jobs."""
