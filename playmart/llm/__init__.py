"""Text corpus preparation for language model training: filtering, deduplication, decontamination and output.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns may have any name;
operators that feed a downstream step pass the full input row through in the ``row`` struct. Nothing else in the
library imports this package.
"""
