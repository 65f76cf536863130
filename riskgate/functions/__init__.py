"""Column expressions: scoring rules, clocks, hashes and signatures."""
