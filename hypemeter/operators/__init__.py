"""DataFrame -> DataFrame operators: tokens, term counts, scoring and reports."""
