"""functions of sparkwright."""
