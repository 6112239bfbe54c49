"""Dataset cleaning and data quality reports on missing values, duplicates and imbalance."""
