"""Jobs and named queries. A query takes a SparkSession and the input table directory, and returns a DataFrame."""
