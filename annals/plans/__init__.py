"""Jobs that read a stored history, apply operators to it and publish the result."""
