"""Column expressions. Everything here builds native Catalyst expressions; nothing runs Python per row."""
