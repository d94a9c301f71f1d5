"""Write plain or zipped text files with exact names, which Spark's built-in writers do not support.

Each file is split into segments that tasks encode and compress in parallel. A second step only
concatenates the staged segments and renames the result to its final path. This spreads a large
file across tasks and ensures that a failed or retried task never leaves a partial file.

The input has one row per block of text:

- ``file``: the file path, relative to the output directory
- ``segment``: the segment's sort order within the file
- ``text``: complete lines, including line terminators
- ``records``: the number of records in the text
"""

import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.filesystem import HadoopDirectory, resolve_arrow_filesystem
from trunkline.workspace import checkpoint, get_task_slots

# On call records, higher compression levels are slower and shrink archives by only a few percent.
DEFLATE_LEVEL = 1
_LAST_DEFLATE_BLOCK = b"\x03\x00"
_CRC_POLYNOMIAL = 0xEDB88320
_CHUNK_BYTES = 1 << 22
_SEGMENTS_SCHEMA = "file string, segment long, records long, path string, stored long, size long, crc long"
_FILES_SCHEMA = "file string, records long"


def partition_by_segment(blocks_df: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition blocks by file and segment, sorting each segment by ``sort_columns``."""
    return blocks_df.repartition("file", "segment").sortWithinPartitions(
        "file", "segment", *sort_columns
    )


def write_files(
    blocks_df: DataFrame,
    output_dir: str,
    *,
    header: str = "",
    zipped: bool = False,
    keep_existing: bool = False,
) -> DataFrame:
    """Write the files and return ``file`` and ``records`` for each one written.

    A segment's blocks must be contiguous within one partition, as produced by ``partition_by_segment``.
    Every file starts with ``header``. With ``zipped``, each ``NAME.zip`` contains its text as
    ``NAME.csv``. Existing files are overwritten unless ``keep_existing`` is set.
    """
    target = HadoopDirectory(blocks_df.sparkSession, output_dir)
    with target.scratch() as temp_dir:
        writer = _FileWriter(
            target.uri, temp_dir, header.encode(), zipped, keep_existing
        )
        segments_df = blocks_df.select("file", "segment", "text", "records").mapInArrow(
            writer.stage, _SEGMENTS_SCHEMA
        )
        by_file_df = segments_df.repartition(
            get_task_slots(blocks_df.sparkSession), "file"
        )
        counted_df = by_file_df.withColumn(
            "segments", F.count("*").over(Window.partitionBy("file"))
        )
        return checkpoint(
            counted_df.sortWithinPartitions("file", "segment").mapInArrow(
                writer.join, _FILES_SCHEMA
            )
        )


@dataclass(frozen=True)
class _FileWriter:
    """The two executor-side steps of ``write_files``: staging segments and concatenating them."""

    uri: str
    scratch: str
    header: bytes
    zipped: bool
    keep_existing: bool

    def stage(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each segment to a temporary path unique to this task attempt."""
        fs, root = resolve_arrow_filesystem(self.uri)
        for (file, segment), slices in groupby(
            _split_by_segment(batches), itemgetter(0)
        ):
            if self._is_kept(fs, f"{root}/{file}"):
                continue
            chunks = (
                (_concat_utf8(batch["text"]), pc.sum(batch["records"]).as_py())
                for _, batch in slices
            )
            metadata = self._store(fs, root, chunks)
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "segment": segment, **metadata}]
            )

    def join(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Concatenate each file's segments and move the result to its final path."""
        fs, root = resolve_arrow_filesystem(self.uri)
        header_segments = (
            [self._store(fs, root, [(self.header, 0)])] if self.header else []
        )
        rows = (row for batch in batches for row in batch.to_pylist())
        for file, staged_segments in groupby(rows, itemgetter("file")):
            temp_path = self._new_path(root)
            final_path = f"{root}/{file}"
            # After an executor is lost, only some segments of a completed file may have been restaged.
            if self._is_kept(fs, final_path):
                continue
            segments = [*header_segments, *staged_segments]
            # A Python worker cannot distinguish an executor failure between batches from the end of the input.
            if len(segments) - len(header_segments) != segments[-1]["segments"]:
                raise EOFError(f"some segments of {file} never arrived")
            with fs.open_output_stream(temp_path) as out:
                if self.zipped:
                    _write_archive(
                        fs, segments, posixpath.basename(file).removesuffix(".zip"), out
                    )
                else:
                    _copy_segments(fs, segments, out)
            fs.create_dir(posixpath.dirname(final_path))
            fs.move(temp_path, final_path)
            num_records = sum(segment["records"] for segment in segments)
            yield pa.RecordBatch.from_pylist([{"file": file, "records": num_records}])

    def _is_kept(self, fs: FileSystem, path: str) -> bool:
        return self.keep_existing and fs.get_file_info(path).is_file

    def _new_path(self, root: str) -> str:
        return f"{root}/{self.scratch}/{uuid4().hex}"

    def _store(
        self, fs: FileSystem, root: str, chunks: Iterable[tuple[bytes, int]]
    ) -> dict:
        path = self._new_path(root)
        compressor = (
            zlib.compressobj(DEFLATE_LEVEL, wbits=-zlib.MAX_WBITS)
            if self.zipped
            else None
        )
        num_records = size = crc = 0
        with fs.open_output_stream(path) as out:
            for data, count in chunks:
                num_records, size, crc = (
                    num_records + count,
                    size + len(data),
                    zlib.crc32(data, crc),
                )
                out.write(compressor.compress(data) if compressor else data)
            if compressor:
                # A sync flush ends the deflate stream on a byte boundary, so segments can be concatenated.
                out.write(compressor.flush(zlib.Z_SYNC_FLUSH))
            return {
                "records": num_records,
                "path": path,
                "stored": out.tell(),
                "size": size,
                "crc": crc,
            }


def _split_by_segment(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split batches at file and segment boundaries, yielding each slice with its ``(file, segment)`` key."""
    for batch in filter(len, batches):
        file, segment = batch["file"], batch["segment"]
        is_boundary = pc.or_(
            pc.not_equal(file[1:], file[:-1]), pc.not_equal(segment[1:], segment[:-1])
        )
        starts = np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *starts.tolist(), len(batch)]):
            yield (file[start].as_py(), segment[start].as_py()), batch[start:end]


def _concat_utf8(strings: pa.Array) -> pa.Buffer:
    """Concatenate a string array into a single UTF-8 buffer."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings)
    return pc.binary_join(list_array, pa.scalar("", strings.type))[0].as_buffer()


def _copy_segments(fs: FileSystem, segments: list[dict], out: pa.NativeFile) -> None:
    for segment in segments:
        with fs.open_input_stream(segment["path"]) as source:
            while chunk := source.read(min(segment["stored"], _CHUNK_BYTES)):
                out.write(chunk)


def _crc_multiply(left: int, right: int) -> int:
    """Multiply two polynomials modulo the CRC-32 polynomial, in reflected bit order (x**0 is the highest bit)."""
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ _CRC_POLYNOMIAL * (right & 1)
    return product


def _combine_crcs(segments: list[dict]) -> int:
    """Compute the CRC-32 of the concatenated segments from their individual checksums and sizes.

    Appending n bytes multiplies the checksum by x**(8n), which takes O(log n) steps with repeated squaring.
    """
    powers = [1 << (31 - 8)]
    crc = segments[0]["crc"]
    for segment in segments[1:]:
        for bit in range(segment["size"].bit_length()):
            if bit == len(powers):
                powers.append(_crc_multiply(powers[-1], powers[-1]))
            if segment["size"] >> bit & 1:
                crc = _crc_multiply(powers[bit], crc)
        crc ^= segment["crc"]
    return crc


def _write_archive(
    fs: FileSystem, segments: list[dict], name: str, out: pa.NativeFile
) -> None:
    """Write already deflated segments as the only member of a zip archive."""
    member = zipfile.ZipInfo(f"{name}.csv")
    member.compress_type = zipfile.ZIP_DEFLATED
    member.external_attr = 0o644 << 16
    member.header_offset = 0
    member.CRC = _combine_crcs(segments)
    member.file_size = sum(segment["size"] for segment in segments)
    member.compress_size = sum(segment["stored"] for segment in segments) + len(
        _LAST_DEFLATE_BLOCK
    )
    out.write(member.FileHeader())
    _copy_segments(fs, segments, out)
    out.write(_LAST_DEFLATE_BLOCK)
    with zipfile.ZipFile(out, "w") as archive:
        archive.filelist.append(member)
