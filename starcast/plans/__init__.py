"""End-to-end plans: the catalog study and the named queries built on it."""
