"""DataFrame-to-DataFrame building blocks of reports, loads and checks."""
