"""End-to-end jobs that read raw inputs, train models and write reports."""
