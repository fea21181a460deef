"""Read input tables and uploads, and write or export results."""
