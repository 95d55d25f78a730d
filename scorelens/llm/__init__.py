"""Preparation of language-model training data: documents, pages and embeddings."""
