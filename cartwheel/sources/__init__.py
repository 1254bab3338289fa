"""Reading and writing the store tables."""
