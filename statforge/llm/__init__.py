"""Preparing a text corpus for language-model training, as Spark jobs over a table of documents.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and
reads only the columns it names; others may have any name. A null text counts
as an empty one unless the operator says otherwise.
"""
