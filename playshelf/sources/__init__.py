"""Read and write tables on any file system accessible to Spark."""
