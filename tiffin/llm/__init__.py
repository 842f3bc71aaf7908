"""Preparing text corpora for language-model training: filtering, duplicate
and leak removal, search, mixing and sharding.

Each module holds one operator with its own interface; ``queries`` applies
the operators to a folder of tables.
"""
