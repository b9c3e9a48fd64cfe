"""Claims, provider and launch analytics for rare-disease teams, on Apache Spark."""

from claimloom.study import Study

__all__ = ["Study"]
