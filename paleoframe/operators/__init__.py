"""DataFrame operators: cleaning, profiling, star schema, validation and reports."""
