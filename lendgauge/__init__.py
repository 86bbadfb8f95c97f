"""Credit-portfolio analytics for consumer loan books, on Spark.

``operators`` and ``ml`` provide DataFrame transformations, ``sources`` handles I/O, and ``plans``
and ``streaming`` combine them into jobs that take a Spark session and a data folder.
"""

__version__ = "0.1.0"
