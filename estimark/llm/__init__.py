"""Operators that prepare text collections for training language models:
filtering, de-duplication, decontamination, scoring, mixing and archiving."""
