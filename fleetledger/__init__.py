"""Analytics for a vehicle-rental marketplace, built on Spark DataFrames.

``sources`` reads and writes tables, ``functions`` and ``operators`` are the building blocks,
``plans`` and ``models`` define DataFrame transformations, ``jobs`` and ``streaming`` keep stored
tables up to date, and ``queries`` runs any of these against a data directory in one call.
"""

__version__ = "0.1.0"
