"""Jobs: each takes a Spark session and the folder holding the store tables."""
