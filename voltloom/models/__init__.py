"""Per-cell curve fits and models trained on lab-wide data."""
