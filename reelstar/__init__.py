"""Film-rental warehouse on Spark.

Turns normalised rental tables into a star schema (date, film, store and
customer dimensions around a rental fact), checks it, loads it in full,
incrementally or from streams, and answers the dashboard's revenue reports.
"""

__version__ = "0.1.0"
