"""Step-level and cycle-level analysis of each unit."""
