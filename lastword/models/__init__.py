"""Planning models fitted to the feeds' current records."""
