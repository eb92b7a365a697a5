"""Jobs that build the master table, merge new files into it, and run the pipeline end to end."""
