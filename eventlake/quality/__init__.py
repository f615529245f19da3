"""Data quality checks for invalid lines, missing hours, late-arriving events and schema drift."""
