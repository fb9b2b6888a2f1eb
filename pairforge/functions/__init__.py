"""Column -> Column functions: text, JSON fields, templates, chat format, audit."""
