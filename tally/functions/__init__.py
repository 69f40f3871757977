"""Column expressions: splitting and tokenizing text, click JSON fields, calendar values."""
