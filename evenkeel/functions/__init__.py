"""Column expressions and array helpers. None of them triggers a Spark job."""
