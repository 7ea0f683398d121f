"""Reports on the product table, and data quality checks on its values and names."""
