"""DataFrame-to-DataFrame building blocks of the report jobs."""
