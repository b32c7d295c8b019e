"""Where results go: written tables and the report history."""
