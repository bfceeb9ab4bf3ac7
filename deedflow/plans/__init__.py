"""End-to-end jobs that chain operators and control what is written and when."""
