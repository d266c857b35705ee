"""Hadoop FileSystem helpers that work with any URI the cluster can read, using the cluster's credentials."""

import io
import re
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Hadoop's local file system hides ``.name.crc``, treats it as the checksum file for ``name``, and fails to build that
# path if the name contains a colon. Landing files are produced externally, so read them without the checksum layer.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Java method chains that extract a FileStatus attribute as a string.
NAME_METHODS = (
    "org.apache.hadoop.fs.FileStatus.getPath",
    "org.apache.hadoop.fs.Path.getName",
)
SIZE_METHODS = ("org.apache.hadoop.fs.FileStatus.getLen", "java.lang.Object.toString")
IS_FOLDER_METHODS = (
    "org.apache.hadoop.fs.FileStatus.isDirectory",
    "java.lang.Object.toString",
)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_path(spark, path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def get_raw_fs_and_path(spark: SparkSession, path: str):
    """Like ``get_fs_and_path``, but bypass the checksum layer on the local file system."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return (
        filesystem.getRawFileSystem()
        if filesystem.getScheme() == "file"
        else filesystem
    ), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def list_matching_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the sorted names of files directly in ``folder`` that match ``glob``. The glob is applied in the JVM."""
    filesystem, hadoop_path = get_raw_fs_and_path(spark, folder)
    statuses = filesystem.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
    )
    entries = _statuses_to_arrow(spark, statuses)
    return sorted(entries["name"].filter(pc.invert(entries["is_folder"])).to_pylist())


def list_folder(spark: SparkSession, folder: str) -> pa.Table:
    """Return ``name``, ``size_bytes`` and ``is_folder`` for each entry directly in ``folder``, including hidden ones."""
    filesystem, hadoop_path = get_raw_fs_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {folder}")
    return _statuses_to_arrow(spark, filesystem.listStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of entries directly in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = get_fs_and_path(spark, folder)
    return (
        _map_statuses(spark, filesystem.listStatus(hadoop_path), *NAME_METHODS)
        if filesystem.exists(hadoop_path)
        else []
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it appears atomically on any file system."""
    create_file(spark, path, "")


def create_file(spark: SparkSession, path: str, text: str) -> None:
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return a file's contents as a string, or None if it does not exist."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with open_bytes(spark, path) as stream:
        return stream.read().decode()


def open_bytes(
    spark: SparkSession, path: str, decompress: bool = False
) -> io.BufferedReader:
    """Open a binary stream for small reads on the driver. With ``decompress``, apply the codec for the file extension."""
    filesystem, hadoop_path = get_raw_fs_and_path(spark, path)
    if not decompress:
        return io.BufferedReader(_JavaStream(filesystem.open(hadoop_path)))
    codecs = spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams
    return io.BufferedReader(
        _JavaStream(codecs.createInputStream(_hadoop_conf(spark), hadoop_path))
    )


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only for directories that the caller named and wrote in this run."""
    filesystem, hadoop_path = get_fs_and_path(spark, folder)
    filesystem.delete(hadoop_path, True)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI, matching how Spark reports input file paths."""
    return _java_path(spark, qualify_path(spark, path)).toUri().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI without a trailing slash."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _java_path(spark: SparkSession, path: str):
    return _java_class(spark.sparkContext._gateway, "org.apache.hadoop.fs.Path")(path)


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _statuses_to_arrow(spark: SparkSession, statuses) -> pa.Table:
    names, sizes, folder_flags = (
        pa.array(_map_statuses(spark, statuses, *methods), pa.string())
        for methods in (NAME_METHODS, SIZE_METHODS, IS_FOLDER_METHODS)
    )
    folder_mask = folder_flags.cast(pa.bool_())
    sizes = pc.if_else(folder_mask, 0, sizes.cast(pa.int64()))
    return pa.table({"name": names, "size_bytes": sizes, "is_folder": folder_mask})


def _map_statuses(spark: SparkSession, statuses, *methods: str) -> list[str]:
    """Apply a method chain to every FileStatus inside the JVM and fetch the results in a single call.

    Results are joined with a slash, which cannot occur in a file name.
    """
    gateway = spark.sparkContext._gateway
    get_class = partial(_java_class, gateway)
    n_entries = len(statuses)
    # Copy to Object[] because Py4J requires an array to match the declared parameter type exactly.
    objects = gateway.new_array(get_class("java.lang.Object"), n_entries)
    get_class("java.lang.System").arraycopy(statuses, 0, objects, 0, n_entries)
    values = get_class("java.util.ArrayList")(
        get_class("java.util.Arrays").asList(objects)
    )
    for method in methods:
        values.replaceAll(_as_java_function(gateway, method))
    joined = get_class("java.lang.String").join("/", values)
    return joined.split("/") if joined else []


@cache
def _java_class(gateway, name: str):
    return getattr(gateway.jvm, name)


@cache
def _as_java_function(gateway, method: str):
    """Wrap a public no-argument Java instance method, given by its fully qualified name, as a ``UnaryOperator``."""
    class_name, _, method_name = method.rpartition(".")
    java = gateway.jvm.java
    reflected_method = _java_class(gateway, class_name)._java_lang_class.getMethod(
        method_name, gateway.new_array(java.lang.Class, 0)
    )
    handle = java.lang.invoke.MethodHandles.publicLookup().unreflect(reflected_method)
    operator_class = java.util.function.UnaryOperator._java_lang_class
    return java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
        operator_class, handle
    )


class _JavaStream(io.RawIOBase):
    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._stream.readNBytes(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()
