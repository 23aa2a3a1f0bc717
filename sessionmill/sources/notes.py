"""Small metadata values stored alongside a table, such as its settings or load progress."""

import json
import uuid

from sessionmill.sources.folders import Folder


class VersionedMetadata:
    """A versioned JSON value. Each write atomically adds a file, and reads return the latest."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self, default=None):
        versions = self._versions()
        return (
            json.loads((self.folder / versions[-1]).read_bytes())
            if versions
            else default
        )

    def write(self, value) -> None:
        version = (
            max(
                (int(name.removesuffix(".json")) for name in self._versions()),
                default=0,
            )
            + 1
        )
        temp_file = self.folder / f"{uuid.uuid4().hex}.draft"
        temp_file.write_bytes(json.dumps(value, sort_keys=True).encode())
        temp_file.move_to(self.folder / f"{version:09}.json")

    def _versions(self) -> list[str]:
        return [name for name in self.folder.names() if name.endswith(".json")]
