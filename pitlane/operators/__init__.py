"""DataFrame-to-DataFrame operators: entries, history, race lookup, audit, models."""
