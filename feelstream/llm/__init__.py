"""Operators for preparing language-model training data: cleaning, de-duplication, formatting
and packing of document, embedding and conversation tables."""
