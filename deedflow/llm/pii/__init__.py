"""PII detection and masking using only DataFrame operations."""
