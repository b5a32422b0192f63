"""Reusable column expressions for business rules on values, periods and response payloads."""
