"""Main text extraction from web pages, with site template removal."""
