"""Reports that supplement the two gold tables. Each takes silver rows and returns a DataFrame."""
