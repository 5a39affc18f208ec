"""Write and read a tokenized corpus as compressed binary files of token ids.

The output folder contains `part-NNNNNN.s8b` files, in document order, and a Parquet table `index`.
Each file is a sequence of frames, each holding a few megabytes of complete documents. A frame
consists of the magic bytes `S8B1`, a CRC-32 of the rest of the frame, the length of each array in
`_SECTIONS`, and the arrays themselves, all little-endian.

`index` has one row per frame with its `file`, byte `position` and `size`, `lowest_id` and
`highest_id` (document ids), `n_tokens`, and `start` (its global token offset). The index is written
last, so a folder without it is incomplete.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from platewatch.llm.batches import (
    binary_array,
    split_batches,
    offsets,
    configure_session,
)
from platewatch.llm.files import resolve_filesystem, create_output_folder
from platewatch.llm.simple8b import EncodedIds, decode, encode
from platewatch.llm.tokens import TokenEncoder
from platewatch.operators.ordered import PrecedingAggregate, scan
from platewatch.session import compute_num_partitions
from platewatch.shipping import broadcast
from platewatch.sources.paths import StoragePath, require_input
from platewatch.sources.scratch import materialize

_MAGIC = b"S8B1"
_SECTIONS = {
    "doc_ids": "<i8",
    "words": "<u8",
    "escapes": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "doc_lengths": "<u4",
    "lacks_id": "?",
}
_LENGTHS_FORMAT = f"<{len(_SECTIONS)}Q"
_FRAMES_SCHEMA = "file string, position long, size long, n_tokens long, lowest_id long, highest_id long"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append `end_id`, and write to a new folder in `doc_id` order.

    A null or empty text is encoded as just `end_id`. Null document ids sort first; rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input
    produces an empty index. Writes are safe under executor loss: each task renames its temporary
    file only once it is complete, and a retried task writes identical bytes.
    """
    spark = docs.sparkSession
    configure_session(spark)
    encoder = broadcast(spark, TokenEncoder(tokenizer_path))
    uri = create_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, root = resolve_filesystem(uri)
        file_name = f"part-{TaskContext.get().partitionId():06d}.s8b"
        temp_path = f"{root}/.{file_name}.{uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for batch in split_batches(chain([first_batch], batches)):
                token_ids, doc_offsets = encoder.value.encode(batch["text"], end_id)
                metadata = {
                    "position": file.tell(),
                    "size": file.write(
                        _encode_frame(batch["doc_id"], token_ids, doc_offsets)
                    ),
                    "n_tokens": len(token_ids),
                    "lowest_id": pc.min(batch["doc_id"]).as_py(),
                    "highest_id": pc.max(batch["doc_id"]).as_py(),
                }
                columns = {
                    key: pa.array([value], pa.int64())
                    for key, value in metadata.items()
                }
                yield pa.record_batch({"file": [file_name], **columns})
        filesystem.move(temp_path, f"{root}/{file_name}")

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    frames = materialize(
        sorted_docs.mapInArrow(write_partition, _FRAMES_SCHEMA), "frames"
    )
    index = scan(
        frames,
        [],
        ["file", "position"],
        {"start": PrecedingAggregate("sum", "n_tokens")},
    )
    index.fillna({"start": 0}).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. If `doc_id_range` is given, only documents
    in that inclusive range are returned, and only their frames and blocks are read and decoded.
    """
    configure_session(spark)
    require_input(spark, f"{folder}/index/_SUCCESS", "finished token index")
    uri = StoragePath(spark, folder).uri()
    index = spark.read.parquet(f"{folder}/index")
    if doc_id_range:
        min_id, max_id = doc_id_range
        index = index.filter(
            (col("highest_id") >= min_id) & (col("lowest_id") <= max_id)
        )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                frame = file.read_at(entry["size"], entry["position"])
            if frame[:8] != _frame_header(memoryview(frame)[8:]):
                raise ValueError(
                    f"{entry['file']} is damaged from byte {entry['position']} on"
                )
            yield _decode_documents(_parse_frame(frame), entry["start"], doc_id_range)

    num_partitions = compute_num_partitions(
        spark, index.count(), fewest_rows=4, most_rows=64
    )
    return index.repartition(num_partitions).mapInArrow(
        read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _frame_header(body: bytes | memoryview) -> bytes:
    return _MAGIC + struct.pack("<I", zlib.crc32(body))


def _encode_frame(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
) -> bytes:
    arrays = encode(token_ids)._asdict() | {
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "doc_lengths": np.diff(doc_offsets),
        "lacks_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
    }
    sections = [
        np.ascontiguousarray(arrays[name], dtype) for name, dtype in _SECTIONS.items()
    ]
    body = b"".join([struct.pack(_LENGTHS_FORMAT, *map(len, sections)), *sections])
    return _frame_header(body) + body


def _parse_frame(frame: bytes) -> dict[str, np.ndarray]:
    sections = {}
    position = 8 + struct.calcsize(_LENGTHS_FORMAT)
    for (name, dtype), length in zip(
        _SECTIONS.items(), struct.unpack_from(_LENGTHS_FORMAT, frame, 8)
    ):
        sections[name] = np.frombuffer(frame, dtype, length, position)
        position += sections[name].nbytes
    return sections


def _decode_documents(
    sections: dict[str, np.ndarray],
    token_offset: int,
    doc_id_range: tuple[int, int] | None,
) -> pa.RecordBatch:
    doc_ids = sections["doc_ids"]
    null_mask = sections["lacks_id"]
    start, end = 0, len(doc_ids)
    if doc_id_range:
        start = np.count_nonzero(null_mask | (doc_ids < doc_id_range[0]))
        end = max(start, np.count_nonzero(null_mask | (doc_ids <= doc_id_range[1])))
    doc_offsets = offsets(sections["doc_lengths"])[start : end + 1]
    token_ids = decode(
        EncodedIds(*(sections[name] for name in EncodedIds._fields)),
        doc_offsets[0],
        doc_offsets[-1],
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids[start:end], mask=null_mask[start:end]),
            "start": token_offset + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": binary_array(
                token_ids.astype("<u4", copy=False), doc_offsets - doc_offsets[0]
            ),
        }
    )
