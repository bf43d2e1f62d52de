"""Column expressions shared by operators: JSON typing, text patterns, reply parsing, prompts."""
