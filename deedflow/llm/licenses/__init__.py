"""Detect license notices in documents using only DataFrame operations."""
