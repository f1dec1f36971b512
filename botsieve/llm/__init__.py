"""Operators for preparing language-model training data: tokens, archives, duplicates, packing, search, screening."""
