"""Domain-independent utilities: scratch storage, size checks, and skew-safe joins and sorts."""
