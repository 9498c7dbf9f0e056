"""The dental benefits model and the jobs built on it."""
