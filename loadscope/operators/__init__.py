"""DataFrame-to-DataFrame building blocks: cleaning, roll-ups, joins, windows, models."""
