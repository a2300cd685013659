"""Preparing text corpora for language-model training: deduplication, scanning, mixing, packing."""
