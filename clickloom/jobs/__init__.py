"""End-to-end jobs, from input files to stored results."""
