"""Text corpus preparation for language model training: filtering, deduplication and auditing.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. Null
text is treated as empty. The rest of the library does not depend on this package.
"""
