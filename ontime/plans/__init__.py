"""End-to-end jobs, and every job and report run against a snapshot."""
