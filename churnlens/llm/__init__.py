"""Operators that prepare text corpora for language-model training: scoring,
filtering, extraction, de-duplication, decontamination and mixing."""
