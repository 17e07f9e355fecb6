"""DataFrame-to-DataFrame operators: cleaning, quarantine, quality checks, reports."""
