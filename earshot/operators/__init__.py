"""General-purpose DataFrame operators designed for skewed data, so no hot key ends up in a single task."""
