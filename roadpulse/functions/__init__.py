"""Built-in column expressions of the traffic feed: measures, times, labels, tokens."""
