"""Jobs over a folder of landed tables. Each job takes ``(spark, source_dir)`` (plus its
parameters) and returns a DataFrame; jobs that write take their locations as arguments."""
