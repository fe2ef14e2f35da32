"""Batch jobs. Each reads from an input directory and writes to an output directory."""
