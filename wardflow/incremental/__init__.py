"""Tables that are updated incrementally by merging in new records."""
