"""Jobs that process drop folder files and run logs."""
