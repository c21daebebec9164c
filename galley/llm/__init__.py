"""Operators that prepare a text corpus for language-model training, as Spark jobs.

Each module holds one operator with its own general interface.  ``corpus_queries``
holds the jobs that apply them to whole tables.
"""
