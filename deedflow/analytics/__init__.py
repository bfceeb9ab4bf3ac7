"""Analytical reports on the published tables.

A disposition's price is repeated on each of its parcels and sales may have been fetched twice, so every
report first deduplicates to distinct sales or deals. Duplicate input rows do not affect the results.
"""
