"""Reports on flattened events, as produced by ``eventlake.events.flatten_events``.

Reports that use only curated columns can also run on the curated dataset.
"""
