"""End-to-end jobs over stored history, and the reports built on them."""
