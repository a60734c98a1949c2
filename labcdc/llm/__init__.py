"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and works on whole texts:
extraction from web pages, repeated passages and lines, quality rules,
near-duplicates, benchmark leaks, sharding, packing, scoring and chat
formatting.  :mod:`labcdc.llm.queries` applies each to a folder of tables.
"""
