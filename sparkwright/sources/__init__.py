"""sources of sparkwright."""
