"""Column-level building blocks: text cleaning, type conversion, time math."""
