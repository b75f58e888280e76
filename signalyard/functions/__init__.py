"""Column expressions: XML attributes, tag lists, JSON type checks, emotion lexicons, text helpers."""
