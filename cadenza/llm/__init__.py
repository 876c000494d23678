"""Corpus preparation for language-model training: deduplication, filtering, mixing and packing.

Every operator takes and returns DataFrames and keeps all heavy work inside Spark tasks. Where a
task runs Python it receives whole Arrow batches and works on them with vectorised code.
"""
