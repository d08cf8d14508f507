"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Its document operators share three rules,
applied by `documents.select_document_texts`: null text is treated as empty, rows with a null
`doc_id` are dropped, and rows are deduplicated on `doc_id`, keeping the maximum text value.
"""
