"""A two-level index of web captures, for looking up a URL or a whole site without scanning the archives.

Captures are stored as CDXJ lines, ``key timestamp {json}``. The SURT key reverses the host so that a
site's pages and subdomains sort together. The lines are sorted into shards of compressed blocks. Each
shard ends with a sparse block index that holds the first and last key of every block. A lookup is a
binary search of the block index, followed by range reads of only the candidate blocks.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.members import MEMBER_SCHEMA, GzipMemberWriter, read_member
from closebell.llm.warc import CAPTURES_SCHEMA
from closebell.storage.folders import Folder
from closebell.storage.scratch import write_and_reload

BLOCK_LINES = 1_000
# Block indexes truncate keys to this length to bound their size. Lines in the blocks keep the full key.
KEY_LENGTH = 1_024

_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"  # scheme, user and www
    r"([^/?#]*?)\.?(?::80|:443|(:\d+))?(?=[/?#]|\z)"  # host and port
    r"/?([^?#]*)\??([^#]*)"  # path and query
)
_ENTRY_SCHEMA = f"first_key STRING, last_key STRING, {MEMBER_SCHEMA}"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for a prefix scan.
_MAX_KEY_SENTINEL = b"\xff"

# The first and last key of a block or shard, and the location of the gzip member holding the block or block index.
_Entry = tuple[str, str, str, int, int]


def to_surt_key(url: Column) -> Column:
    """``https://www.Shop.example.org:443/a?y=2&x=1#top`` as ``org,example,shop)/a?x=1&y=2``.

    Case, scheme, user, ``www``, default ports, fragment, a final slash and the order of parameters are
    dropped. Text that is no URL still gets a key, and null counts as empty.
    """
    normalised_url = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))),
        r"[\x00-\x20\x7F]|%([01][0-9a-f]|7f)",
        "%20",
    )
    host, port, path, query = (
        F.regexp_extract(normalised_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.concat(
        F.lit("?"),
        F.array_join(F.sort_array(F.split(F.nullif(query, F.lit("")), "&")), "&"),
    )
    return F.concat_ws(
        "", reversed_host, port, F.lit(")/"), F.rtrim(path, F.lit("/")), sorted_query
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A persisted capture index. ``shards`` has one row per range partition written when it was built."""

    shards: DataFrame

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
    ) -> CaptureIndex:
        """Index the ``CAPTURES_SCHEMA`` rows from ``write_archives`` in a new folder, one line per row, duplicates included.

        Range partitioning uses the full line, so a hot host, or even a single URL, can span multiple shards.
        """
        metadata = F.to_json(
            F.struct(
                "url",
                "page_id",
                "record_type",
                "payload_digest",
                "file",
                "offset",
                "length",
            )
        )
        lines = captures.select(
            F.concat_ws(" ", to_surt_key(F.col("url")), "timestamp", metadata).alias(
                "line"
            )
        )
        writer = partial(
            _write_shard, Folder(captures.sparkSession, folder).uri(), block_lines
        )
        shards = (
            lines.repartitionByRange("line")
            .sortWithinPartitions("line")
            .mapInArrow(writer, _ENTRY_SCHEMA)
        )
        return cls(write_and_reload(shards, f"{folder}/shards"))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> CaptureIndex:
        """Load an existing index from ``folder``."""
        return cls(spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/shards"))

    def find(self, urls: DataFrame, match: str = "exact") -> DataFrame:
        """Look up each distinct ``url``, returning the matched ``prefix``, ``url_key`` and ``CAPTURES_SCHEMA`` columns.

        ``match`` is ``exact`` for the same key, ``prefix`` for keys that start with it, ``host`` for the
        same host, or ``domain`` for the host and its subdomains. There is no limit on the number of URLs.
        """
        key = F.col("key")
        host = F.substring_index(key, ")", 1)
        prefixes = {
            "exact": [F.concat(key, F.lit(" "))],
            "prefix": [key],
            "host": [F.concat(host, F.lit(")"))],
            "domain": [F.concat(host, F.lit(delimiter)) for delimiter in "),:"],
        }
        if match not in prefixes:
            raise ValueError(f"match must be one of {', '.join(prefixes)}")
        keys = urls.select(to_surt_key(F.col("url").cast("string")).alias("key"))
        search_prefixes = keys.select(
            F.explode(F.array(*prefixes[match])).alias("prefix")
        ).distinct()
        shards = urls.sparkSession.sparkContext.broadcast(
            sorted(map(tuple, self.shards.collect()))
        )
        blocks = (
            search_prefixes.repartitionByRange("prefix")
            .sortWithinPartitions("prefix")
            .mapInArrow(
                partial(_locate_blocks, shards), f"prefix STRING, {MEMBER_SCHEMA}"
            )
        )
        lines = (
            blocks.repartition("file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(_read_blocks, "prefix STRING, line STRING")
        )
        fields = lines.select("prefix", F.split("line", " ", 3).alias("fields"))
        capture = F.from_json(F.col("fields")[2], CAPTURES_SCHEMA).withField(
            "timestamp", F.col("fields")[1]
        )
        return fields.select(
            "prefix", F.col("fields")[0].alias("url_key"), F.inline(F.array(capture))
        )


def find_overlapping_entries(
    entries: Sequence[_Entry], prefix: str
) -> Sequence[_Entry]:
    """Binary-search key-sorted ``entries`` for those whose key range may contain a line starting with ``prefix``."""
    lower_bound = prefix[:KEY_LENGTH].encode()
    start = bisect_left(
        entries, lower_bound, key=lambda entry: entry[1].encode() + b" "
    )
    return entries[
        start : bisect_left(
            entries,
            lower_bound + _MAX_KEY_SENTINEL,
            start,
            key=lambda entry: entry[0].encode() + b" ",
        )
    ]


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    writer, block_index = None, []
    while block := list(islice(lines, block_lines)):
        writer = writer or GzipMemberWriter(
            folder, f"cdx-{TaskContext.get().partitionId():05d}", ".gz"
        )
        keys = (line.partition(" ")[0][:KEY_LENGTH] for line in (block[0], block[-1]))
        block_index.append(
            (*keys, *writer.add("".join(f"{line}\n" for line in block).encode()))
        )
    if writer:
        byte_range = writer.add(json.dumps(block_index).encode())
        yield _to_record_batch(
            [(block_index[0][0], block_index[-1][1], writer.finish(), *byte_range)],
            "first_key",
            "last_key",
        )


def _locate_blocks(
    shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each prefix with its candidate blocks. Prefixes are sorted, so only one block index is cached at a time."""
    cached_shard, block_index = None, []
    for batch in batches:
        pairs = (
            (shard, prefix)
            for prefix in batch["prefix"].to_pylist()
            for shard in find_overlapping_entries(shards.value, prefix)
        )
        for shard, lookups in groupby(pairs, itemgetter(0)):
            if shard != cached_shard:
                entries = json.loads(read_member(*shard[2:]))
                cached_shard, block_index = shard, [
                    (first_key, last_key, shard[2], *byte_range)
                    for first_key, last_key, *byte_range in entries
                ]
            if blocks := [
                (prefix, *block[2:])
                for _, prefix in lookups
                for block in find_overlapping_entries(block_index, prefix)
            ]:
                yield _to_record_batch(blocks, "prefix")


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for block, lookups in groupby(rows, itemgetter("file", "offset", "length")):
        lines = read_member(*block).split(b"\n")[:-1]
        prefixes, matched_lines = [], []
        for row in lookups:
            prefix = row["prefix"].encode()
            matches = lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _MAX_KEY_SENTINEL
                )
            ]
            prefixes += [prefix] * len(matches)
            matched_lines += matches
        yield pa.record_batch(
            {
                "prefix": pa.array(prefixes, pa.string()),
                "line": pa.array(matched_lines, pa.string()),
            }
        )


def _to_record_batch(rows: list[tuple], *leading_columns: str) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column) for column in zip(*rows, strict=True)],
        [*leading_columns, "file", "offset", "length"],
    )
