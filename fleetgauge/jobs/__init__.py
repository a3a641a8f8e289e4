"""Batch jobs that maintain tables in an output directory and are safe to rerun after an interruption."""
