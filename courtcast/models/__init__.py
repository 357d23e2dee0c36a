"""Win-probability models on Spark MLlib."""
