"""DataFrame-to-DataFrame operators: cleaning, marts, incremental
maintenance, reports and quality checks."""
