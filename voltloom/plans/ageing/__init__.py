"""Degradation analysis over cycle life, for individual cells and groups of cells."""
