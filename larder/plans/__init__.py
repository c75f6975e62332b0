"""Runnable jobs: read extracts, wire operators together, write results."""
