"""Jobs that update tables incrementally as new data arrives."""
