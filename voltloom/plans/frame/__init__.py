"""The frame (one wide, gap-filled time series per unit) and its derived views."""
