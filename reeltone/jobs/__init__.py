"""End-to-end jobs. Each provides ``run`` for DataFrames and ``run_on_files`` for CSV files."""
