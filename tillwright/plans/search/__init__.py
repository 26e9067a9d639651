"""Similarity search and clustering on product embeddings."""
