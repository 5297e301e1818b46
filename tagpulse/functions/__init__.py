"""Column-level building blocks; see ``tagpulse.functions.text``."""
