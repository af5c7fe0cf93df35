"""Listing analytics on Spark.

Profiling, cleaning, grouped reports, word statistics, chart tables and
model fitting for scraped rental-listing tables, written as DataFrame
transformations that Catalyst plans and Spark executes.
"""

__version__ = "0.1.0"
