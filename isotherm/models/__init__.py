"""Models fitted to the archive: an interpretable regression, a trained forecaster and climate region clustering."""
