"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and input text is never truncated;
- a null ``doc_id`` is a valid id, and duplicate rows (same id and text) each get their own copy of the result;
- other columns are ignored or passed through, and an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
