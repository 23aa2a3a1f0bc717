"""Helpers for session ids and composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmill.functions import quoted
from sessionmill.schemas import EVENT_KEY, SESSION_KEY

ID_SEPARATOR = "#"


def session_uid(
    start_second: Column, key_columns: Sequence[str] = SESSION_KEY
) -> Column:
    """Build the id ``<user>#<product>#<start epoch second>``, or null if any part is null."""
    prefix = " || ".join(
        f"string({quoted(name)}) || '{ID_SEPARATOR}'" for name in key_columns
    )
    return F.concat(F.expr(prefix), start_second.cast("string"))


def parse_session_start(uid: Column) -> Column:
    """Extract the start epoch second from a session id, or null if the id is malformed."""
    return F.substring_index(uid, ID_SEPARATOR, -1).try_cast("long")


def parse_candidate_keys(uid: str) -> list[tuple[str, str]]:
    """Return every (user, product) split of a session id, as either may contain the separator."""
    parts = uid.split(ID_SEPARATOR)[:-1]
    join = ID_SEPARATOR.join
    return [(join(parts[:i]), join(parts[i:])) for i in range(1, len(parts))]


def is_complete(key_columns: Sequence[str] = EVENT_KEY) -> Column:
    """Return whether all key columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_columns))


def key_hash(key_columns: Sequence[str] = EVENT_KEY, seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of the key columns."""
    # xxhash64 skips nulls, so ("a", null) and (null, "a") would collide without the isnull flags.
    hash_args = ", ".join(
        f"{name}, isnull({name})" for name in map(quoted, key_columns)
    )
    return F.expr(f"xxhash64({seed}, {hash_args})")
