"""Data quality checks for cell, sensor and logging faults that a gap-filled export would hide."""
