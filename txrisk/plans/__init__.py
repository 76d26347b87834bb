"""End-to-end batch jobs, each with one entry point that takes input and output locations."""
