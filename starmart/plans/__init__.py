"""Jobs and reports: each public ``run_*`` function takes (spark, source_dir) and returns a DataFrame."""
