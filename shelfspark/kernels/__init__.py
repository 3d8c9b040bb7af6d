"""NumPy kernels that Spark tasks run on one bounded batch or block of rows."""
