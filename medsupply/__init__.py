"""Spark analytics for medicines demand and shortage signals.

Monthly prescribing, dispensing and hospital medicines feeds are conformed,
their product and organisation codes harmonised through versioned lookups,
curated into one fact table with shortage flags, checked for quality and
analysed as per-product monthly series, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
