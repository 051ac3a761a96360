"""Corpus preparation for language-model training: filters, near copies, mixing."""
