"""plans of sparkwright."""
