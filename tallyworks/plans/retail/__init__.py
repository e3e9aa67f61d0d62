"""Sales line items: profiling, cleaning, reports and customer models."""
