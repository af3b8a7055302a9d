"""Column expressions: cleansing, calendar attributes, holidays and deterministic sampling."""
