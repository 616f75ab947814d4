"""Readers and writers with explicit schemas: raw click logs, article catalogues,
word-count files and text corpora."""
