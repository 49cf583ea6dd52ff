"""Column expressions: text, numbers, dates, labels and validity intervals."""
