"""End-to-end jobs built from the operators, each a function of (spark, data_dir)."""
