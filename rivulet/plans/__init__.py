"""The jobs over the school tables. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""
