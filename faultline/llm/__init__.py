"""Preparation of text corpora for language-model training, as Spark jobs.

Nothing outside this subpackage depends on it. Every module holds one operator with its
own general interface; ``jobs`` applies them to a folder of tables.
"""
