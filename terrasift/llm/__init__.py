"""Text corpus preparation for LLM training: extraction, filtering, deduplication, scanning and tokenization.

Operators take and return DataFrames; ``jobs`` applies each one to the tables in a data directory. Unless its
docstring says otherwise, a document operator

- requires the columns ``doc_id`` and ``text``, and returns one row per input row;
- passes other columns through, overwriting any that share a name with an output column;
- treats null text as empty, and never truncates text;
- treats rows with the same ``doc_id`` and ``text`` as one document, and gives them all the same result;
- orders documents by ``doc_id``, nulls last, breaking ties by a hash of the text;
- returns an empty DataFrame for empty input.
"""
