"""DataFrame operators of the sentiment flow and of the reports built on it."""
