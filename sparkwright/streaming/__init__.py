"""streaming of sparkwright."""
