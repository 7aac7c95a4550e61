"""Data source readers. Raw input readers return malformed rows with a non-null `reason` instead of failing."""
