"""Write a corpus as token ids in Simple-8b files, and read them back.

Each file contains these little-endian sections, in order:

====================  ======================================================================
words                 the encoded token ids of all documents, concatenated
exceptions            the values referenced by escape words
blocks                each block's word offset and token offset, followed by the two totals
documents             each document's id, id validity flag and token count
footer                the lengths of the four arrays, and a file signature
====================  ======================================================================

Each task attempt writes to unique file names. The Parquet table ``manifest``, which Spark commits last, lists only
the files from successful attempts, so a lost executor cannot cause partial or duplicate output.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.files import Folder
from starmart.llm import simple8b
from starmart.llm.arrays import to_binary_column, lengths_to_offsets, split_by_weight
from starmart.llm.documents import replace_invalid_utf8, select_document_columns
from starmart.llm.tasks import Columns, map_partitions, checkpoint_to_scratch
from starmart.llm.tokenizing import Vocabulary
from starmart.operators.keys import with_running_offset

SIGNATURE = b"S8BIDS01"
FOOTER = struct.Struct("<4Q8s")
WORD_DTYPE = np.dtype("<u8")
BLOCK_DTYPE = np.dtype([("word", "<i8"), ("id", "<i8")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<i8")])

MANIFEST = "manifest"
IDS_PER_FILE = 2**28
MAX_FILES_PER_TASK = 2**20
TEXT_BATCH_SIZE = 2**22
ID_BATCH_SIZE = 2**19
# Length of the text prefix in the range partition key, which spreads a skewed doc_id across partitions.
RANGE_KEY_CHARS = 64


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, file_ids: int = IDS_PER_FILE
) -> None:
    """Tokenize every row and write the ids by ascending ``doc_id``, in files of up to about ``file_ids`` tokens.

    Null or empty text produces only the end token. Rows with a null ``doc_id`` come first. Rows with duplicate ids are
    all written, ordered by text. Other columns are ignored, and empty input produces an empty manifest. ``folder`` must
    be accessible to both Spark and Arrow, and must not contain previous output. Invalid UTF-8 is replaced with U+FFFD.
    """
    target = Folder(docs.sparkSession, folder)
    if target.holds(MANIFEST):
        raise FileExistsError(f"{target} already holds token files")
    partitioned_df = select_document_columns(docs, "doc_id", "text").repartitionByRange(
        "doc_id", F.substring("text", 1, RANGE_KEY_CHARS)
    )
    sorted_df = replace_invalid_utf8(
        partitioned_df.sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(_write_partition, str(target), vocabulary, file_ids)
    manifest_df = map_partitions(
        sorted_df,
        write_partition,
        "place long, file string, documents long, ids long",
        TEXT_BATCH_SIZE,
    )
    manifest_df, _ = with_running_offset(
        checkpoint_to_scratch(manifest_df, "token-files"),
        "place",
        F.col("ids"),
        "start",
    )
    manifest_df.drop("place").write.parquet(f"{target}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, the format that training code expects.
    """
    source = Folder(spark, folder)
    manifest_df = spark.read.parquet(f"{source}/{MANIFEST}").select("file", "start")
    read_partition = partial(_read_partition, str(source))
    ddl = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        manifest_df.repartitionByRange(max(manifest_df.count(), 1), "start"),
        read_partition,
        ddl,
    )


class TokenFile:
    """Random-access reader for the token ids in one file."""

    def __init__(self, file: pa.NativeFile) -> None:
        *lengths, signature = FOOTER.unpack(
            file.read_at(FOOTER.size, file.size() - FOOTER.size)
        )
        dtypes = [WORD_DTYPE, WORD_DTYPE, BLOCK_DTYPE, DOCUMENT_DTYPE]
        sizes = [length * dtype.itemsize for length, dtype in zip(lengths, dtypes)]
        if signature != SIGNATURE or sum(sizes) + FOOTER.size != file.size():
            raise ValueError("this is not a complete token file")
        self._file = file
        self._exceptions, self._blocks, self.documents = (
            np.frombuffer(
                file.read_at(sizes[section], sum(sizes[:section])), dtypes[section]
            )
            for section in (1, 2, 3)
        )
        self._first_ids = self._blocks["id"].copy()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, reading only the blocks that contain them."""
        start_block = self._blocks[
            np.searchsorted(self._first_ids, start, side="right") - 1
        ]
        stop_block = self._blocks[np.searchsorted(self._first_ids, stop)]
        words = self._file.read_at(
            (stop_block["word"] - start_block["word"]) * WORD_DTYPE.itemsize,
            start_block["word"] * WORD_DTYPE.itemsize,
        )
        return simple8b.decode(np.frombuffer(words, WORD_DTYPE), self._exceptions)[
            start - start_block["id"] : stop - start_block["id"]
        ]


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), location.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def _write_partition(
    location: str,
    vocabulary: Vocabulary,
    file_ids: int,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    (fs, folder), partition_id = (
        _resolve_filesystem(location),
        TaskContext.get().partitionId(),
    )
    fs.create_dir(folder)
    for file_index, first_chunk in enumerate(chunks):
        name = f"ids-{partition_id:06d}-{file_index:04d}-{uuid4().hex}.s8b"
        with fs.open_output_stream(f"{folder}/{name}") as file:
            doc_count, token_count = _write_file(
                file, chain([first_chunk], chunks), vocabulary, file_ids
            )
        sort_key = partition_id * MAX_FILES_PER_TASK + file_index
        yield {
            "place": [sort_key],
            "file": [name],
            "documents": [doc_count],
            "ids": [token_count],
        }


def _write_file(
    file: pa.NativeFile,
    chunks: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    file_ids: int,
) -> tuple[int, int]:
    """Write chunks until the file reaches ``file_ids`` tokens, and return its document and token counts."""
    exceptions, blocks, documents = [], [], []
    word_count = token_count = 0
    for chunk in chunks:
        ids, lengths = vocabulary.encode(chunk["text"])
        packed = simple8b.encode(ids, sum(map(len, exceptions)))
        file.write(packed.words.astype(WORD_DTYPE, copy=False))
        exceptions.append(packed.exceptions.astype(WORD_DTYPE))
        token_offsets = np.arange(
            token_count, token_count + len(ids), simple8b.BLOCK_VALUES
        )
        blocks.append(
            np.rec.fromarrays(
                [word_count + packed.block_words, token_offsets], BLOCK_DTYPE
            )
        )
        doc_ids = [
            np.asarray(chunk["doc_id"].fill_null(0)),
            np.asarray(chunk["doc_id"].is_valid()),
        ]
        documents.append(np.rec.fromarrays([*doc_ids, lengths], DOCUMENT_DTYPE))
        word_count = word_count + len(packed.words)
        token_count = token_count + len(ids)
        if token_count >= file_ids:
            break
    blocks.append(np.array([(word_count, token_count)], BLOCK_DTYPE))
    sections = [np.concatenate(parts) for parts in (exceptions, blocks, documents)]
    file.write(
        b"".join(section.tobytes() for section in sections)
        + FOOTER.pack(word_count, *map(len, sections), SIGNATURE)
    )
    return len(sections[-1]), token_count


def _read_partition(
    location: str, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fs, folder = _resolve_filesystem(location)
    for entry in chain.from_iterable(chunk.to_pylist() for chunk in chunks):
        with fs.open_input_file(f"{folder}/{entry['file']}") as file:
            reader = TokenFile(file)
            offsets = lengths_to_offsets(reader.documents["length"])
            for start, stop in split_by_weight(
                reader.documents["length"], ID_BATCH_SIZE
            ):
                documents, ids = reader.documents[start:stop], reader.ids(
                    offsets[start], offsets[stop]
                ).astype("<u4")
                yield {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + offsets[start:stop],
                    "n_tokens": documents["length"].copy(),
                    "ids": to_binary_column(
                        ids, offsets[start : stop + 1] - offsets[start]
                    ),
                }
