"""Training data preparation for language models. Nothing else in the library depends on this.

The operators take DataFrames. A *documents* table has an integer ``doc_id`` and a ``text`` column.
Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a *word* is a run of characters other than the six ASCII whitespace characters;
- offsets are zero-based and measured in code points, and end offsets are exclusive;
- ids may be null or duplicated, and each row is processed independently;
- other columns pass through, except that an added column replaces one of the same name;
- empty input produces an empty result.
"""
