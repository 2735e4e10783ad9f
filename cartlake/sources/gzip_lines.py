"""Read many gzip text files in one pass, isolating corruption errors to the affected file.

Spark's built-in gzip reader either fails the whole job on a corrupt file or silently truncates it. Here Spark
streams the compressed bytes from any configured file system, and the tasks decompress them.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.folders import escape_glob

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With Hadoop's pass-through codec, the text reader returns a file's raw bytes in order, split on newline bytes.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting, under the key used by the shaded Hadoop client in Spark's distribution.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLOCK_BYTES = 4 * 2**20
_LINES_SCHEMA = pa.schema([("uri", pa.string()), ("line", pa.binary())])


def _reassemble_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Rejoin the chunks that the text reader split on newlines. This may append a trailing newline to a file."""
    for batch in batches:
        uri_runs = pc.run_end_encode(batch["uri"])
        chunks = pa.ListArray.from_arrays(
            [0, *uri_runs.run_ends.to_pylist()], batch["piece"].cast(pa.binary())
        )
        for uri, block in zip(
            uri_runs.values.to_pylist(), pc.binary_join(chunks, b"\n").to_pylist()
        ):
            yield uri, block + b"\n"


def _inflate(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a file of one or more gzip members, yielding blocks of bounded size."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    member_bytes = 0
    for block in blocks:
        member_bytes += len(block)
        while block:
            yield decompressor.decompress(block, _BLOCK_BYTES)
            block = decompressor.unconsumed_tail
            if decompressor.eof:
                block = decompressor.unused_data
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                member_bytes = len(block)
    if member_bytes > len(b"\n"):
        raise zlib.error("the file ends inside a member")


def _decompress_lines(blocks: Iterable[bytes]) -> Iterator[list[bytes | None]]:
    partial_line = b""
    try:
        for block in _inflate(blocks):
            *lines, partial_line = (partial_line + block).split(b"\n")
            yield lines
        yield [partial_line]
    except zlib.error:
        yield [None]


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri, file_blocks in groupby(
        _reassemble_blocks(batches), key=lambda pair: pair[0]
    ):
        for lines in filter(None, _decompress_lines(block for _, block in file_blocks)):
            yield pa.record_batch(
                [pa.repeat(uri, len(lines)), pa.array(lines, pa.binary())],
                schema=_LINES_SCHEMA,
            )


def read_gzip_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` with its file's ``uri``. Lines may be invalid UTF-8. A corrupt file ends with a null line."""
    chunks_df = spark.read.options(**_PASSTHROUGH_CODEC_OPTIONS).text(
        [escape_glob(path) for path in paths]
    )
    return (
        chunks_df.selectExpr("_metadata.file_path AS uri", "binary(value) AS piece")
        .mapInArrow(_decompress_batches, "uri string, line binary")
        .selectExpr("uri", "string(line) AS line")
    )
