"""Column expressions: UTC time and spans, mention matching, score formulas, text rules."""
