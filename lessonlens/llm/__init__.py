"""Preparation of training text: deduplication, filtering, scoring, mixing and vector search."""
