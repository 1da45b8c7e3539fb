"""Column-level building blocks: the window grid, duration options and JSON encoding."""
