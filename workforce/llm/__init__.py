"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; :mod:`workforce.llm.queries`
applies them to whole tables and derives compact result columns.
"""
