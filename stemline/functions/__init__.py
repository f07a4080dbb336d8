"""Column expressions: text-to-number rules, payload parsing, row checks."""
