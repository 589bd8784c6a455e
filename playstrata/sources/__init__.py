"""I/O for logs, models, result tables and the shared scratch directory."""
