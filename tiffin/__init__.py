"""Tiffin: a medallion lakehouse for food delivery data, built on PySpark.

Landing files of orders, reviews and restaurants are ingested raw (bronze), cleaned and
deduplicated (silver), and modelled as a star schema (gold) that feeds a dashboard.
"""

__version__ = "0.2.0"
