"""Column expressions for timestamps, amounts, partition paths, strict JSON and the wire format."""
