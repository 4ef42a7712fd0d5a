"""Column-level helpers: rounding, time text, substring flags and chart factors."""
