"""Reading input tables and files, and writing results to shared storage."""
