"""operators of sparkwright."""
