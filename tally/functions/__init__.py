"""Column-level building blocks: money, dates, JSON request bodies, rules."""
