"""Data quality: audits, gaps, duplicates, spikes, gap filling and the removal of artificial level shifts."""
