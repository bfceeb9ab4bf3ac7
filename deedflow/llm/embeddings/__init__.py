"""Whitening and near-duplicate detection for ``(vec_id, embedding)`` DataFrames."""
