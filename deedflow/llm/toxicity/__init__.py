"""Toxicity scoring with a bidirectional GRU and attention pooling, applied to sliding windows over each text."""
