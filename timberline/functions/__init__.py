"""Column expressions: projection, polygon measures, forest codes, text measures and name rules."""
