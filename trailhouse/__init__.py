"""Trailhouse: web event tracking, warehousing and product analytics as Spark jobs."""

__version__ = "0.1.0"
