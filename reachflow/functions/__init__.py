"""Column expressions: event time, ticks, windows, rates and text helpers."""
