"""End-to-end jobs of the study, each a function of (spark, data_dir)."""
