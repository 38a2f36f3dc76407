"""Jobs that keep stored tables current as new rows land."""
