"""Social feed analytics: search, report panels, trends and network analysis."""
