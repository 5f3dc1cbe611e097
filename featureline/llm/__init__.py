"""Preparation of language-model training text: formatting, deduplication,
decontamination, classification, token counts and packing."""
