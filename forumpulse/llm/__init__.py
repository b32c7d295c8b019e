"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame with (at least) the columns ``doc_id``
and ``text``; :mod:`forumpulse.llm.jobs` applies them to a folder of tables.
"""
