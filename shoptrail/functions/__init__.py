"""Column expressions: parsing, UTC reporting keys and business labels."""
