"""End-to-end jobs: reading the tables, running an operator, writing results."""
