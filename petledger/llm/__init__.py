"""Corpus preparation for language-model training: each module is one operator over a documents table."""
