"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Unless its docstring says otherwise, every operator

- processes each text without truncation and treats a null text as an empty string;
- returns empty output for empty input, and duplicate output rows for duplicate input rows;
- passes through the columns it does not read, including nulls, and overwrites any that share a
  name with its output columns.
"""
