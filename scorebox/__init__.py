"""Ball-by-ball cricket analytics on Apache Spark, for batch and streaming."""
