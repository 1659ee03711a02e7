"""Batch jobs that write output: report batches, forecast files, validation and table maintenance."""
