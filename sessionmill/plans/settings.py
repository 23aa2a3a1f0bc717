"""Track the settings a table was built with, so later jobs cannot write incompatible rows."""

from sessionmill.sources.tables import Table


class SettingsMismatchError(ValueError):
    """Raised before any write when a job's settings conflict with the table's."""


def get_table_settings(table: Table) -> dict:
    """Return the table's stored settings, or an empty dict if none have been recorded."""
    return table.note("settings").read({})


def require_settings(table: Table, **expected) -> None:
    """Raise if the stored settings conflict with ``expected``, and record any not yet set."""
    stored = get_table_settings(table)
    for name, value in expected.items():
        if stored.get(name, value) != value:
            raise SettingsMismatchError(
                f"{table.folder.path} was built with {name}={stored[name]!r}, not {value!r}"
            )
    if expected.keys() - stored.keys():
        reset_settings(table, **stored | expected)


def reset_settings(table: Table, **settings) -> None:
    """Overwrite all of the table's settings. Call only once its rows conform to the new ones."""
    table.note("settings").write(settings)
