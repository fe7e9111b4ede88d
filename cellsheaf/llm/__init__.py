"""Preparing text, web pages and embeddings for language-model training, as Spark jobs.

Each module holds one operator working on plain DataFrames; :mod:`cellsheaf.llm.jobs` applies the
operators to the tables of a corpus folder.
"""
