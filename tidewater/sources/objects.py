"""A Spark sink that stores every row as one object of a given name.

Spark's own writers name their files themselves.  A landing zone needs names that tell
the request, so that a repeated request replaces its old answer and nothing else.

    store_objects(rows, root)            # rows: path string, content string

Tasks write to a folder of their own under ``root``.  Only when all have ended does the
commit move the objects of the successful attempts to their places; a failed job leaves
the landing zone as it was.  There is one object per API answer, so the names that the
commit handles are bounded by what an extraction run can request.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

SCHEMA = "path string, content string"
#: Requests to the store that the commit has open at once.
MOVES_AT_ONCE = 16


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark names it, and the path in it."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(root)


def object_path(folder: Column, name: Column) -> Column:
    """Where an object is stored: its name is percent-encoded, as Hadoop paths can't hold colons."""
    return F.concat(folder, F.lit("/"), F.replace(F.url_encode(name), F.lit("+"), F.lit("%20")))


def object_name(path: Column) -> Column:
    """The name of the object at ``path``."""
    return F.url_decode(F.substring_index(path, "/", -1))


@dataclass
class Stored(WriterCommitMessage):
    """Objects that one task has written: from where to where."""
    moves: list[tuple[str, str]] = field(default_factory=list)


class ObjectWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        # Spark's readers skip folders that begin with an underscore.
        self.stage = f"_stage-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[Row]) -> Stored:
        store, root = open_store(self.root)
        own = f"{root}/{self.stage}/{uuid.uuid4().hex}"
        store.create_dir(own)
        done = Stored()
        for number, (path, content) in enumerate(iterator):
            with store.open_output_stream(f"{own}/{number}") as stream:
                stream.write((content or "").encode())
            done.moves.append((f"{own}/{number}", f"{root}/{path}"))
        return done

    def commit(self, messages: list[Stored | None]) -> None:
        store, root = open_store(self.root)
        moves = [move for message in messages if message for move in message.moves]
        for folder in {target.rpartition("/")[0] for _, target in moves}:
            store.create_dir(folder)
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(lambda move: store.move(*move), moves))
        self._drop_stage(store, root)

    def abort(self, messages: list[Stored | None]) -> None:
        self._drop_stage(*open_store(self.root))

    def _drop_stage(self, store: fs.FileSystem, root: str) -> None:
        """Remove what this write has staged and not moved."""
        if store.get_file_info(f"{root}/{self.stage}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.stage}")


class ObjectSink(DataSource):
    """``format("objects")``: needs the option ``path`` and rows of ``path, content``."""

    @classmethod
    def name(cls) -> str:
        return "objects"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema, overwrite: bool) -> ObjectWriter:
        return ObjectWriter(self.options["path"])


def store_objects(rows: DataFrame, root: str) -> None:
    """Store each row of ``path, content`` as the object ``<root>/<path>``, replacing older ones.

    A null content is stored as an empty object.  Give each path once.
    """
    spark: SparkSession = rows.sparkSession
    spark.dataSource.register(ObjectSink)
    rows.select("path", "content").write.format("objects").mode("append").option("path", root).save()
