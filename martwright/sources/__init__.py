"""I/O for raw inputs, landed files, source databases and stored tables."""
