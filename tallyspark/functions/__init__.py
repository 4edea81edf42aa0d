"""Column-expression building blocks: text, numbers, dates and exact decimal math."""
