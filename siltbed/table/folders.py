"""Partition version folders and their Spark/Hive path encoding."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from siltbed.table.spec import VERSION_COLUMN

# The folder name for a null partition value, and the characters that are percent-encoded in paths.
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# A partition's values as strings, in partition column order.
PartitionKey = tuple[str | None, ...]


@dataclass(frozen=True, order=True)
class PartitionFolder:
    """A single version of a partition.

    Attributes:
        key: The typed values in Spark's canonical string form, so equal partitions have equal keys.
        location: The folder's discovered location, or None for its default path under the table.
        spelling: The raw key as stored in the catalog, such as ``01`` for 1.
    """

    key: PartitionKey
    version: int
    location: str | None = field(default=None, compare=False)
    spelling: PartitionKey | None = field(default=None, compare=False)

    def path(self, partition_by: Sequence[str]) -> str:
        """Return the folder's default path, relative to the table location."""
        segments = [
            f"{escape(name)}={NULL_PARTITION_NAME if value is None else escape(value)}"
            for name, value in zip(partition_by, self.key, strict=True)
        ]
        return "/".join([*segments, f"{VERSION_COLUMN}={self.version}"])


def get_latest_versions(
    folders: Iterable[PartitionFolder],
) -> dict[PartitionKey, PartitionFolder]:
    """Return the latest version of each partition in ``folders``."""
    return {
        folder.key: folder
        for folder in sorted(folders, key=lambda folder: folder.version)
    }


def escape(text: str) -> str:
    return ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
