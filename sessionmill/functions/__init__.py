"""Column expressions, all built from functions that run inside the JVM.

Those that nearly every job uses are written as SQL text, which takes one call into the JVM to
build instead of dozens.
"""


def quoted(name: str) -> str:
    """A column name as it stands in SQL text."""
    return "`" + name.replace("`", "``") + "`"
