"""Jobs that read a data folder and run the operators; each takes (spark, data_dir)."""
