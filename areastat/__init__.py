"""Small-area statistics on unpaid care work, as PySpark jobs."""

__version__ = "0.1.0"
