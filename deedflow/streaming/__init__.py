"""Structured Streaming jobs.

Sales are staged weeks late and responses arrive out of order, so no job uses a watermark. Late rows are never
dropped, and results do not depend on arrival order, batch boundaries or restarts.
"""
