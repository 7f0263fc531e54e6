"""Operators for preparing language-model training data: filtering, matching, packing, archives."""
