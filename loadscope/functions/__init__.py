"""Column expressions: wall-clock time, profiles, map projections and geometry."""
