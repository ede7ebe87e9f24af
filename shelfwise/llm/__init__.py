"""Operators that turn a raw text corpus into training data for language models.

Input documents have ``doc_id`` and ``text`` columns. Unless noted, all operators handle edge cases the same way:
null text is treated as empty, long text is never truncated, every input row gets its own result
even if its id is null or duplicated, and empty input produces empty output.
Nothing else in the library depends on this package.
"""
