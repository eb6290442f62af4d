"""Column expressions: labels, status codes and address arithmetic."""
