"""Read lines from landing files, regardless of file name or input splits.

Spark skips files whose names start with a dot or an underscore, and infers the compression codec from the
extension. Affected files are opened under an alias through a Hadoop ViewFs mount table. The mount table
exists only in the reader's options, so tasks read the files in place and nothing is copied.

A file too large for one writer may be multipart: a folder with the file's name containing ``part-00000-of-00003``
and so on, each ending on a line boundary. The parts are read as one concatenated file with a single header.
"""

import io
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hashmark.functions.file_names import (
    PART_GLOB,
    PART_NAME,
    source_file_name,
    url_decode_path,
)
from hashmark.operators.joins import broadcast_if_small, union_all
from hashmark.session import checkpoint_df, create_local_df
from hashmark.sources.filesystem import (
    NO_CHECKSUM_OPTIONS,
    as_uri,
    is_folder,
    escape_glob,
    list_matching_files,
    open_bytes,
)

CODEC_EXTENSIONS = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "lzo",
    "snappy",
    "zst",
    "zstd",
)
FILE_NO = "file_no"
SPLIT_START = "_split_start"
ROW = "_row"
# The lower 33 bits of ``ROW`` hold the row index within a task.
ROWS_PER_TASK = 1 << 33


class FirstLine(NamedTuple):
    """A file's first non-blank line, with its part number and byte offset within that part."""

    text: str
    part: int = 0
    offset: int = 0


@dataclass(frozen=True)
class LandingFile:
    """The input at ``path``: a single file, a multipart file, or a collection (a folder of similar files)."""

    spark: SparkSession
    path: str

    @cached_property
    def is_folder(self) -> bool:
        return is_folder(self.spark, self.path)

    @cached_property
    def parts(self) -> list[str]:
        """The ordered part file names, if any. Raises ValueError unless they form one complete set."""
        names = (
            list_matching_files(self.spark, self.path, PART_GLOB)
            if self.is_folder
            else []
        )
        names_by_part = {
            (int(m[1]), int(m[2])): name
            for name in names
            if (m := re.fullmatch(PART_NAME, name))
        }
        if sorted(names_by_part) != [
            (part_no, len(names)) for part_no in range(len(names))
        ]:
            raise ValueError(f"The parts of {self.path} are not one complete set")
        return [names_by_part[key] for key in sorted(names_by_part)]

    @property
    def is_collection(self) -> bool:
        return self.is_folder and not self.parts

    @cached_property
    def first_line(self) -> FirstLine | None:
        """The first non-blank line. Collections need a Spark job; otherwise only the start of the file is read."""
        if self.is_collection:
            first = self.lines().head()
            return first and FirstLine(first.line_text)
        for part_no, part in enumerate(
            [self._part(name) for name in self.parts] or [self]
        ):
            # Decode as Latin-1 so that a line's length equals its byte count.
            with io.TextIOWrapper(
                open_bytes(self.spark, part.path, part._is_packed),
                "latin-1",
                newline="",
            ) as lines:
                offset = 0
                for line in lines:
                    text = (
                        line.rstrip("\r\n")
                        .encode("latin-1")
                        .decode("utf-8" if offset else "utf-8-sig", "replace")
                    )
                    if text.strip(" "):
                        return FirstLine(text, part_no, offset)
                    offset += len(line)
        return None

    @property
    def alias(self) -> str | None:
        """The alias Spark needs to read the file correctly, or None if the original name works."""
        if (
            not self._name.startswith((".", "_"))
            and self._is_packed == self._names_codec
        ):
            return None
        return f"file.{self._name.rpartition('.')[2]}" if self._is_packed else "file"

    def open(self) -> tuple[DataFrameReader, str]:
        """Return a reader and a path that resolves to exactly this file or folder."""
        if self.alias:
            reader, folder = _mount_paths(self.spark, {self.alias: self.path})
            read_path = f"{folder}/{self.alias}"
        else:
            reader = self.spark.read.options(**NO_CHECKSUM_OPTIONS)
            read_path = escape_glob(self.path)
        return (
            reader.option("pathGlobFilter", PART_GLOB) if self.parts else reader
        ), read_path

    def text(self) -> DataFrame:
        """Read all lines, including blank ones, into a ``value`` column."""
        reader, read_path = self.open()
        return reader.text(read_path)

    def lines(self) -> DataFrame:
        """Read the non-blank lines as ``line_text``, with their source ``file_name``."""
        return _drop_blank_lines(
            self.text(), source_file_name() if self.is_collection else F.lit(self._name)
        )

    def data_lines(self) -> DataFrame:
        """Return ``lines`` with the header dropped by position, so data lines identical to it are preserved."""
        if self.first_line is None:
            return self.lines()
        if self.is_collection:
            return self._collection_data
        _, part_no, offset = self.first_line
        header_file = self._part(self.parts[part_no]) if self.parts else self
        # Only blank lines precede the header, so it is the first row of the task whose split starts before it.
        is_header = (F.col(ROW) % ROWS_PER_TASK == 0) & (
            F.col(SPLIT_START) < max(offset, 1)
        )
        lines = numbered(header_file.lines()).filter(~is_header).drop(ROW)
        if not self.parts:
            return lines
        other_parts = self.text().filter(
            F.col("_metadata.file_name") != self.parts[part_no]
        )
        return lines.union(_drop_blank_lines(other_parts, F.lit(""))).withColumn(
            "file_name", F.lit(self._name)
        )

    @cached_property
    def _collection_data(self) -> DataFrame:
        return drop_headers(checkpoint_df(numbered(self.lines())))

    @property
    def _name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def _names_codec(self) -> bool:
        return self._name.rpartition(".")[2].lower() in CODEC_EXTENSIONS

    @property
    def _is_packed(self) -> bool:
        """Whether a codec extension follows another extension: ``games.csv.gz`` is compressed, ``games.gz`` is text."""
        return self._names_codec and "." in self._name.rpartition(".")[0].lstrip(".")

    def _part(self, name: str) -> "LandingFile":
        return LandingFile(self.spark, f"{self.path}/{name}")


def read_lines(spark: SparkSession, files: Mapping[int, LandingFile]) -> DataFrame:
    """Read non-blank lines as ``file_no`` and ``line_text``, using as few scans as the file names allow."""
    batchable = {
        file_no: file
        for file_no, file in files.items()
        if not (file.alias or file.is_collection)
    }
    scans, batched = [], set()
    for is_multipart in (False, True):
        paths = {
            file_no: file.path
            for file_no, file in batchable.items()
            if file.is_folder == is_multipart
        }
        if len(paths) > 1:
            scans.append(_shared_scan(spark, paths, is_multipart))
            batched |= paths.keys()
    scans += [
        files[file_no].lines().withColumn(FILE_NO, F.lit(file_no))
        for file_no in files.keys() - batched
    ]
    return union_all(scan.select(FILE_NO, "line_text") for scan in scans)


def read_text_recursive(
    spark: SparkSession, folder: str, suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively read all lines of files ending in one of ``suffixes``, as ``file_name`` and ``value``.

    ``file_name`` is relative to ``folder``. Files are skipped if any segment of it starts with a dot or an underscore.
    """
    text = spark.read.options(**NO_CHECKSUM_OPTIONS).text(
        escape_glob(folder), recursiveFileLookup=True
    )
    path = F.substr(
        "_metadata.file_path", F.lit(len(as_uri(spark, folder).rstrip("/")) + 2)
    )
    suffix_pattern = "|".join(map(re.escape, suffixes))
    # Spark pushes path-only filters down to file listing, so other files are never opened.
    matched = text.filter(
        path.rlike(rf"({suffix_pattern})(/{PART_NAME})?\z") & ~path.rlike(r"(\A|/)[._]")
    )
    return matched.select(
        url_decode_path(F.regexp_replace(path, rf"/{PART_NAME}\z", "")).alias(
            "file_name"
        ),
        "value",
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Add a ``ROW`` ID that increases monotonically within each file split."""
    return lines.withColumn(ROW, F.monotonically_increasing_id())


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line by position, so data lines identical to it are preserved.

    ``lines`` must come from ``numbered`` and be cached or checkpointed so that both passes see the same row IDs.
    """
    headers = (
        lines.groupBy("file_name")
        .agg(F.min(F.struct(SPLIT_START, ROW))[ROW].alias(ROW))
        .select(ROW)
    )
    return lines.join(broadcast_if_small(headers), ROW, "left_anti").drop(
        SPLIT_START, ROW
    )


@dataclass(frozen=True)
class Inbox:
    """The files matching ``<landing>/<subfolder>/*.csv``. Each line's ``file_name`` is relative to ``landing``."""

    landing: str
    subfolder: str

    @property
    def folder(self) -> str:
        return f"{self.landing}/{self.subfolder}"

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the non-blank lines of all files, including hidden files."""
        visible = self.visible_lines(spark.read)
        names = self.hidden_names(spark)
        return visible.union(self.hidden_lines(spark, names)) if names else visible

    def visible_lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the non-blank lines of non-hidden files as a batch or streaming DataFrame."""
        reader = reader.options(pathGlobFilter="[!._]*.csv", **NO_CHECKSUM_OPTIONS)
        return _drop_blank_lines(
            reader.text(escape_glob(self.folder)), self._full_name(source_file_name())
        )

    def hidden_names(self, spark: SparkSession) -> list[str]:
        return list_matching_files(spark, self.folder, "{.csv,[._]*.csv}")

    def hidden_lines(self, spark: SparkSession, names: list[str]) -> DataFrame:
        aliases = {name.encode().hex(): f"{self.folder}/{name}" for name in names}
        reader, folder = _mount_paths(spark, aliases)
        base_name = F.unhex(source_file_name()).cast("string")
        return _drop_blank_lines(
            reader.text([f"{folder}/{alias}" for alias in aliases]),
            self._full_name(base_name),
        )

    def _full_name(self, name: Column) -> Column:
        return F.concat(F.lit(f"{self.subfolder}/"), name)


def _shared_scan(
    spark: SparkSession, paths: Mapping[int, str], is_multipart: bool
) -> DataFrame:
    reader = spark.read.options(
        pathGlobFilter=PART_GLOB if is_multipart else "*", **NO_CHECKSUM_OPTIONS
    )
    uri = F.col("_metadata.file_path")
    if is_multipart:
        uri = F.left(uri, F.length(uri) - F.length("_metadata.file_name") - 1)
    lines = _drop_blank_lines(
        reader.text([escape_glob(path) for path in paths.values()]), uri
    )
    lookup_rows = [(as_uri(spark, path), file_no) for file_no, path in paths.items()]
    lookup_df = create_local_df(
        spark, lookup_rows, {"file_name": "string", FILE_NO: "int"}
    )
    error = F.raise_error(F.concat(F.lit("Read an unlisted file: "), "file_name"))
    # Safe to broadcast: the lookup has one row per path, and the paths already fit in driver memory.
    return lines.join(F.broadcast(lookup_df), "file_name", "left").withColumn(
        FILE_NO, F.coalesce(FILE_NO, error)
    )


def _mount_paths(
    spark: SparkSession, paths_by_alias: Mapping[str, str]
) -> tuple[DataFrameReader, str]:
    """Return a reader and a ViewFs root where each path is mounted under its alias."""
    table = f"landing{uuid.uuid4().hex}"
    links = {
        f"fs.viewfs.mounttable.{table}.link./{alias}": as_uri(spark, path)
        for alias, path in paths_by_alias.items()
    }
    options = {**NO_CHECKSUM_OPTIONS, **links, "fs.viewfs.impl.disable.cache": "true"}
    return spark.read.options(**options), f"viewfs://{table}"


def _drop_blank_lines(text: DataFrame, file_name: Column) -> DataFrame:
    """Drop lines that are empty or contain only spaces. Tabs count as content."""
    return text.filter(F.ltrim("value") != "").select(
        file_name.alias("file_name"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias(SPLIT_START),
    )
