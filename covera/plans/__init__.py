"""Business jobs: each public ``*_job`` function takes ``(spark, base_dir)``,
reads the raw extracts below ``base_dir`` and returns a DataFrame."""
