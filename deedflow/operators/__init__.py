"""DataFrame transformations for extraction, curation and validation."""
