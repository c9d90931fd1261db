"""Feed readers for folders, catalogs, landing zones and CSV files."""
