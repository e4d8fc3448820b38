"""Batch jobs. Each reads stored input, overwrites its previous output, and logs a summary."""
