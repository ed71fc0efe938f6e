"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: web archives, sequence packing,
language identification, quality rules, token counts, URL filters, near
duplicates among vectors and texts, a quality classifier and sampled subword
segmentations. ``queries`` applies them to whole tables.
"""
