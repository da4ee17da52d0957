"""Column expressions: lenient text reads, code classifications and Brazilian formats."""
