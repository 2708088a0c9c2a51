"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise,
null text is treated as empty, text is never truncated, each row is a separate document even if its id is null
or duplicated, and an empty input produces an empty output. Operators that add columns overwrite existing
columns with the same names and preserve all others.
"""

from forecourt.session import register_pickle_by_value

register_pickle_by_value(__name__)
