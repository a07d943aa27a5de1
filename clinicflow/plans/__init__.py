"""The clinic's reports and jobs, each a function of (spark, base_dir, ...)."""
