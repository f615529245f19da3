"""Byte-level file I/O for tasks that need exact copies.

Spark reads files either line by line or whole (up to 2 GB), and generates its own output file
names. Tasks that copy archives therefore access storage directly through Arrow, which supports
local mounts, S3-compatible stores, Google Cloud Storage, Azure and HDFS (requires ``libhdfs``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from eventlake.storage import files

CHUNK_BYTES = 1 << 20

_LOCATION = re.compile(r"([\w+.-]+):(?://([^/]*))?(.*)", re.DOTALL)
_S3_SCHEMES = ("s3", "s3a", "s3n")

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


class UnsupportedStoreError(OSError):
    """Raised when a store is accessible only through Spark's own readers and writers."""


@dataclass(frozen=True)
class StoreRegistry:
    """The Arrow filesystems used by a job. Built on the driver and serialized to executors."""

    _by_origin: dict[tuple[str, str], tuple[fs.FileSystem, str]]

    @classmethod
    def holding(cls, spark: SparkSession, locations: Iterable[str]) -> StoreRegistry:
        """Build a registry for fully qualified URIs, checking access to each store once.

        Raises ``UnsupportedStoreError`` if a store cannot be opened.
        """
        uri_by_origin = {
            _parse_scheme_and_authority(location): location for location in locations
        }
        try:
            registry = cls(
                {origin: _connect(spark, *origin) for origin in uri_by_origin}
            )
            for location in uri_by_origin.values():
                filesystem, path = registry._open(location)
                filesystem.get_file_info(path)
        except (OSError, ValueError, pa.ArrowException) as exc:
            raise UnsupportedStoreError(
                f"Tasks cannot open {list(uri_by_origin.values())}."
            ) from exc
        return registry

    def read(self, location: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks."""
        filesystem, path = self._open(location)
        with filesystem.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk

    def copy(self, source: str, target: str) -> Iterator[bytes]:
        """Copy ``source`` to ``target``, yielding each chunk. Exhaust the iterator to finish."""
        filesystem, path = self._open(target)
        _make_parent(filesystem, path)
        with filesystem.open_output_stream(path, compression=None) as stream:
            for chunk in self.read(source):
                stream.write(chunk)
                yield chunk

    def publish(self, staged_file: str, target: str) -> None:
        """Atomically create or replace ``target`` with the contents of ``staged_file``."""
        (filesystem, staged_path), (_, target_path) = self._open(
            staged_file
        ), self._open(target)
        if _has_folders(filesystem):
            _make_parent(filesystem, target_path)
            filesystem.move(staged_path, target_path)
        else:
            # Re-upload: object store uploads are atomic, and server-side copies have a size limit.
            for _ in self.copy(staged_file, target):
                pass

    def names_in(self, folder: str) -> set[str]:
        """Return a directory's entry names, including hidden ones, or an empty set if missing."""
        filesystem, path = self._open(folder)
        entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return {entry.base_name for entry in entries}

    def _open(self, location: str) -> tuple[fs.FileSystem, str]:
        filesystem, prefix = self._by_origin[_parse_scheme_and_authority(location)]
        return filesystem, prefix + _LOCATION.fullmatch(location)[3]


def s3_options(
    get_conf: Callable[[str], str | None], bucket: str
) -> dict[str, str | bool]:
    """Translate Hadoop S3A config to Arrow options. Per-bucket settings override global ones."""

    def get_s3a_conf(name: str) -> str | None:
        return get_conf(f"fs.s3a.bucket.{bucket}.{name}") or get_conf(f"fs.s3a.{name}")

    options = {
        option: get_s3a_conf(name)
        for name, option in _S3_OPTIONS.items()
        if get_s3a_conf(name)
    }
    return options | {
        "scheme": (
            "http" if get_s3a_conf("connection.ssl.enabled") == "false" else "https"
        ),
        "force_virtual_addressing": get_s3a_conf("path.style.access") != "true",
    }


def _parse_scheme_and_authority(location: str) -> tuple[str, str]:
    scheme, authority, _ = _LOCATION.fullmatch(location).groups("")
    return scheme, authority


def _connect(
    spark: SparkSession, scheme: str, authority: str
) -> tuple[fs.FileSystem, str]:
    if scheme in _S3_SCHEMES:
        options = s3_options(lambda key: files.get_hadoop_conf(spark, key), authority)
        return fs.S3FileSystem(**options), authority
    filesystem, root_path = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, root_path.rstrip("/")


def _has_folders(filesystem: fs.FileSystem) -> bool:
    return filesystem.type_name in ("local", "hdfs")


def _make_parent(filesystem: fs.FileSystem, path: str) -> None:
    if _has_folders(filesystem):
        filesystem.create_dir(path.rpartition("/")[0])
