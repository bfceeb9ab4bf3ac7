"""Property-sale extraction, curation and analysis as PySpark DataFrame jobs."""

from deedflow.schemas import Tables
from deedflow.session import build_session

__all__ = ["Tables", "build_session"]
