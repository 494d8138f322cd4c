"""End-to-end jobs. Each public job takes ``(spark, data_dir)``: the folder holding the
captured tables, and returns a DataFrame with the job's result."""
