"""Column expressions: time, numbers, strict JSON and the binary wire format."""
