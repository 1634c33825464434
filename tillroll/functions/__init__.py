"""Shared utilities: SQL expressions, skew-resistant joins, exact ranks and maximum likelihood estimation."""
