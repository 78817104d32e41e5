"""Where tables come from: catalog names, Parquet folders and raw CSV exports."""
