"""Join raw measurements to their test runs."""
