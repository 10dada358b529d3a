"""Image processing helpers that run inside Spark tasks on batches of equally sized images."""
