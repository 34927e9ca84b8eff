"""Quoting and escaping for SQL identifiers and string literals."""


def quoted(*parts: str) -> str:
    """Build a dot-separated SQL identifier with each part escaped and quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Build a SQL string literal with backslashes and single quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
