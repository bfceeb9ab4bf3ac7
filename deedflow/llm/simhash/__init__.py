"""Near-duplicate detection with SimHash fingerprints and a hierarchical index in Gray code order."""
