"""Corpus preparation for language-model training: archives, de-duplication, filtering, mixing and tokenising."""
