"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column;
other columns are ignored unless an operator is documented to pass them through.
:mod:`tidemill.llm.jobs` applies each operator to the tables in a corpus directory.
"""
