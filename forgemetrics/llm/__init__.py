"""Preparing text corpora for language-model training: reading archives, filtering URLs and
documents, removing copies, leaked test items and secrets, and tokenizing.

Each module holds one operator that works on any DataFrame and one report of
``(spark, data_dir)`` that applies it to a landed table. Nothing else in the library
depends on this package.
"""
