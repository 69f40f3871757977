"""Writing hashes (a key with named fields) to an external key-value store.

Tasks reach the store through a client. A client opens connections; a connection has
``put(key, fields)``, which replaces the whole hash, ``get(key)`` and ``close()``.
As hashes are replaced, a repeated task or job leaves the same store.
"""

from __future__ import annotations

import sqlite3
import zlib
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashConnection(Protocol):
    def put(self, key: str, fields: dict[str, str]) -> None: ...
    def get(self, key: str) -> dict[str, str]: ...
    def close(self) -> None: ...


class HashClient(Protocol):
    """Sent to the tasks, so it must be picklable."""
    def connect(self) -> HashConnection: ...


class RedisHashes:
    """Hashes of a Redis server. Needs the package ``redis`` on the executors."""

    def __init__(self, host: str, port: int = 6379, db: int = 0):
        self.host, self.port, self.db = host, port, db

    def connect(self) -> HashConnection:
        import redis

        return _RedisConnection(redis.Redis(self.host, self.port, self.db, decode_responses=True))


class _RedisConnection:
    def __init__(self, redis):
        self.redis = redis

    def put(self, key: str, fields: dict[str, str]) -> None:
        with self.redis.pipeline(transaction=True) as both:
            both.delete(key)
            if fields:
                both.hset(key, mapping=fields)
            both.execute()

    def get(self, key: str) -> dict[str, str]:
        return self.redis.hgetall(key)

    def close(self) -> None:
        self.redis.close()


class FolderHashes:
    """Hashes in database files of a folder that all executors share, for
    clusters without a store of their own. A key's file follows from its hash."""

    def __init__(self, folder: str, files: int = 16):
        if "://" in folder and not folder.startswith("file://"):
            raise ValueError(f"not a folder that programs can open: {folder}")
        self.folder, self.files = "/" + folder.removeprefix("file:").lstrip("/"), files

    def connect(self) -> HashConnection:
        return _FolderConnection(self.folder, self.files)


class _FolderConnection:
    def __init__(self, folder: str, files: int):
        self.folder, self.files, self.open = Path(folder), files, {}

    def _file(self, key: str) -> sqlite3.Connection:
        number = zlib.crc32(key.encode()) % self.files
        if number not in self.open:
            self.folder.mkdir(parents=True, exist_ok=True)
            own = sqlite3.connect(self.folder / f"hashes-{number}.db", timeout=120)
            own.execute("CREATE TABLE IF NOT EXISTS hashes (key TEXT, field TEXT, value TEXT, PRIMARY KEY (key, field))")
            own.commit()
            self.open[number] = own
        return self.open[number]

    def put(self, key: str, fields: dict[str, str]) -> None:
        own = self._file(key)
        own.execute("DELETE FROM hashes WHERE key = ?", (key,))
        own.executemany("INSERT INTO hashes VALUES (?, ?, ?)", [(key, *f) for f in fields.items()])

    def get(self, key: str) -> dict[str, str]:
        return dict(self._file(key).execute("SELECT field, value FROM hashes WHERE key = ?", (key,)))

    def close(self) -> None:
        """Keeps what was put, all of it or, after an error, as much as was put; a repeated task replaces it."""
        for own in self.open.values():
            own.commit()
            own.close()


def write_hashes(hashes: DataFrame, client: HashClient, connections: int = 16) -> None:
    """Put every row ``key, fields`` (a string map) in the store, over
    ``connections`` connections, one for each partition. A connection is
    given back even if its partition fails."""
    def write(rows: Iterator) -> None:
        with closing(client.connect()) as connection:
            for key, fields in rows:
                connection.put(key, dict(fields))

    # keys of one file of a folder store stay in one partition
    place = F.crc32(F.encode("key", "utf-8")) % connections
    hashes.select("key", "fields").repartitionById(connections, place.cast("int")).foreachPartition(write)


def read_hashes(keys: DataFrame, client: HashClient) -> DataFrame:
    """``key, field, value`` of the hashes of all ``keys`` (column ``key``), as the store has them."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with closing(client.connect()) as connection:
            for batch in batches:
                yield pd.DataFrame([(k, f, v) for k in batch["key"] for f, v in connection.get(k).items()], columns=["key", "field", "value"], dtype=object)

    return keys.select("key").mapInPandas(read, "key string, field string, value string")
