"""Table sources: Parquet tables of a data folder, listing CSV files, and raw CSV exports held in a table."""

from rentscope.sources.csv_files import read_listing_csv
from rentscope.sources.tables import read_table

__all__ = ["read_listing_csv", "read_table"]
