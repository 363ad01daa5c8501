"""End-to-end jobs and the named queries built on them."""
