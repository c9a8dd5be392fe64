"""Text corpus preparation for language-model training: filtering, deduplication, scanning, archiving and mixing.

All operators follow the same conventions:

- They return every input row with the output columns added. An input column with the same name as an output column
  is overwritten; all other input columns are preserved, regardless of their names.
- NULL text is treated as empty, and texts are never truncated. Empty input produces empty output.
- When documents are compared, rows with the same ID and text count as one document and all receive its result.
  NULL is a valid ID and sorts first.
- They may scan the input several times, so pass a materialized table rather than an expensive or nondeterministic plan.
"""
