"""Column expressions for money, dates, postal codes and product titles."""
