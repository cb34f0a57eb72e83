"""A two-level index of web captures, for finding records without scanning the archives.

The lower level has one line per capture, sorted by a URL key with the host reversed and compressed
in blocks. The upper level is a sparse directory with the key range and byte range of each block.
A lookup binary-searches the directory, reads only the blocks that may contain the key, and
binary-searches those.

Each sorted shard has its own directory; only the shard key ranges are stored centrally.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirwatch.llm.archive_files import GzipMemberReader, GzipMemberWriter
from weirwatch.llm.execution import get_shuffle_partitions
from weirwatch.llm.rows import map_records
from weirwatch.sources.folders import Folder

_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"
_MAX_UNICODE_CHAR = "\U0010ffff"


class _Extent(NamedTuple):
    """The key range and location of a gzip member that holds a block or a shard directory."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``http://www.Example.org/a?y=1&x=2`` gives ``org,example)/a?x=2&y=1``.

    Scheme, user, ``www``, default port and fragment are dropped, so a site's pages sort together
    and its subdomains follow. A null URL has the key of an empty one.
    """
    normalized_url = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "",
        F.array_join(F.reverse(host_labels), ","),
        F.when(~port.isin(":", ":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder on shared storage."""

    folder: Folder

    def build(self, captures_df: DataFrame, block_lines: int = 1000) -> None:
        """Index rows by ``url``. All columns are stored and returned by lookups.

        Captures of a heavily skewed URL, such as one in a third of the rows, are spread across
        shards like any others. The manifest is written last and commits the index.
        """
        entry = F.to_json(F.struct(*captures_df.columns))
        lines_df = captures_df.select(
            url_key(F.col("url")).alias("key"), entry.alias("entry")
        )
        sorted_df = lines_df.repartitionByRange("key", "entry").sortWithinPartitions(
            "key", "entry"
        )
        write_shard = partial(
            _write_shard, folder=self.folder.create().uri(), block_lines=block_lines
        )
        extent_schema = (
            "first_key string, last_key string, file string, offset long, length long"
        )
        shards = sorted(map_records(sorted_df, write_shard, extent_schema).collect())
        self._manifest.write_json(
            {"schema": captures_df.schema.jsonValue(), "shards": shards}
        )

    def exists(self) -> bool:
        """Return whether :meth:`build` has completed for this folder."""
        return self._manifest.exists()

    def find_urls(self, urls_df: DataFrame) -> DataFrame:
        """Look up captures by the keys of the ``url`` column, returning each match once."""
        key = url_key(F.col("url"))
        return self._find(
            urls_df.select(key.alias("low")).distinct().withColumn("high", F.col("low"))
        )

    def find_prefix(self, prefix: str) -> DataFrame:
        """Return captures whose keys start with ``prefix``; ``org,example)`` selects one host."""
        bounds = F.lit(prefix).alias("low"), F.lit(prefix + _MAX_UNICODE_CHAR).alias(
            "high"
        )
        return self._find(self.folder.spark.range(1).select(*bounds))

    @property
    def _manifest(self) -> Folder:
        return self.folder / "manifest.json"

    def _find(self, ranges: DataFrame) -> DataFrame:
        manifest = self._manifest.read_json()
        folder = self.folder.uri()
        shards = [_Extent(*shard) for shard in manifest["shards"]]
        # Sort the ranges so that each task reads only a few directories, once each.
        reads_df = map_records(
            ranges.repartitionByRange("low").sortWithinPartitions("low"),
            partial(_search_directories, folder=folder, shards=shards),
            "file string, offset long, length long, low string, high string",
        )
        partitioned_df = reads_df.repartition(
            get_shuffle_partitions(ranges), "file", "offset"
        )
        entries_df = map_records(
            partitioned_df.sortWithinPartitions("file", "offset"),
            partial(_search_blocks, folder=folder),
            "entry string",
        )
        capture = F.from_json("entry", StructType.fromJson(manifest["schema"]))
        return entries_df.select(F.inline(F.array(capture)))


def _write_shard(
    lines: Iterator[tuple], folder: str, block_lines: int
) -> Iterator[_Extent]:
    directory = []
    with GzipMemberWriter(folder, ".cdx.gz") as writer:
        for block in batched(lines, block_lines):
            content = "".join(f"{key} {entry}\n" for key, entry in block).encode()
            directory.append(
                _Extent(block[0][0], block[-1][0], *writer.append(content))
            )
    if directory:
        with GzipMemberWriter(folder, ".idx.gz") as writer:
            location = writer.append(json.dumps(directory).encode())
        yield _Extent(directory[0].first_key, directory[-1].last_key, *location)


def _find_overlapping_extents(
    extents: Sequence[_Extent], low: str, high: str
) -> Sequence[_Extent]:
    start = bisect_left(extents, low, key=attrgetter("last_key"))
    return extents[start : bisect_right(extents, high, key=attrgetter("first_key"))]


def _search_directories(
    ranges: Iterator[tuple], folder: str, shards: Sequence[_Extent]
) -> Iterator[tuple]:
    with GzipMemberReader(folder) as reader:

        @lru_cache(maxsize=4)
        def load_directory(shard: _Extent) -> list[_Extent]:
            content = reader.read(shard.file, shard.offset, shard.length)
            return [_Extent(*block) for block in json.loads(content)]

        for low, high in ranges:
            for shard in _find_overlapping_extents(shards, low, high):
                for block in _find_overlapping_extents(
                    load_directory(shard), low, high
                ):
                    yield block.file, block.offset, block.length, low, high


def _search_blocks(reads: Iterator[tuple], folder: str) -> Iterator[tuple]:
    with GzipMemberReader(folder) as reader:
        for location, ranges in groupby(reads, key=itemgetter(0, 1, 2)):
            lines = reader.read(*location).decode().split("\n")[:-1]
            keys, entries = zip(*(line.split(" ", 1) for line in lines))
            for *_, low, high in ranges:
                yield from zip(
                    entries[bisect_left(keys, low) : bisect_right(keys, high)]
                )
