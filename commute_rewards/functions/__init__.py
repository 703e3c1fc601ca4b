"""Column-to-Column scalar functions, all built from Spark's native expressions."""

from commute_rewards.functions.scalars import (
    blank_id, completed_years, duration_text, haversine_km, one_decimal, parse_typed_date,
    postal_code, pseudo_id, rounded_salary, salary_token, text_token,
    typed_alike,
)

__all__ = [
    "blank_id", "completed_years", "duration_text", "haversine_km", "one_decimal",
    "parse_typed_date", "postal_code", "pseudo_id", "rounded_salary", "salary_token",
    "text_token",
]
