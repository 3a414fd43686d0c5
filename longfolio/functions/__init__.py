"""Column expressions for texts, headings, orderings and token counts."""
