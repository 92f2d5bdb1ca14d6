"""Store a corpus as a single stream of token ids in binary files, with a document index.

    ids/part-<task>-<attempt>.planes      the stream, one file per task; see ``planes``
    documents/                            Parquet: doc_id, start, n_tokens, file, offset

Each task attempt writes its own file, and only files referenced by the index are valid. Spark
commits the index, so failed or duplicate attempts can leave orphan files but never incorrect ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, split, substring

from hopyard.llm.frames import with_offsets
from hopyard.llm.planes import PlaneReader, PlaneWriter
from hopyard.llm.tasks import (
    Batches,
    balanced_ranges,
    byte_lengths,
    map_batches,
    run_bounds,
    sanitise_text,
)
from hopyard.llm.tokenizer import TokenizerFile, CachingWordEncoder, load
from hopyard.session import drop_scratch_tables, materialize, get_shuffle_partitions
from hopyard.sources.folders import exists, qualify_path

_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, file string, offset long"
_ENCODE_BYTES = 8 << 20
_READ_IDS = 1 << 20
# Rows with the same id are range-partitioned by a text prefix; sorting uses the full text.
_PARTITION_KEY_CHARACTERS = 64


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files on a file system accessible to both Spark and PyArrow."""

    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: TokenizerFile,
        end_id: int,
        block_ids: int = 1 << 17,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Encode each text, append ``end_id`` and write the tokens in ascending document id order.

        Null or empty text produces only ``end_id``. Rows with duplicate ids are all written, sorted
        by text, and null ids sort last. Other columns are ignored, and empty input produces an
        empty index. Raises ``FileExistsError`` if the directory already contains an index.
        """
        spark = docs.sparkSession
        if exists(spark, f"{self.path}/documents"):
            raise FileExistsError(f"{self.path} already holds token files")
        ids_uri = qualify_path(spark, f"{self.path}/ids")
        num_planes = -(-max(len(load(tokenizer)) - 1, end_id).bit_length() // 8)

        def write_partition(batches: Batches) -> Batches:
            if (first_batch := next(batches, None)) is None:
                return
            file_name = (
                f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
            )
            file_system, ids_dir = _resolve_path(ids_uri)
            file_system.create_dir(ids_dir)
            with file_system.open_output_stream(f"{ids_dir}/{file_name}") as stream:
                writer = PlaneWriter(stream, num_planes, block_ids)
                for batch in chain([first_batch], batches):
                    for start, stop in balanced_ranges(
                        byte_lengths(batch["text"]), _ENCODE_BYTES
                    ):
                        yield _append_documents(
                            writer, file_name, batch[start:stop], tokenizer, end_id
                        )
                writer.finish()

        id_order = asc_nulls_last("doc_id")
        texts = docs.select(
            col(id_col).cast("long").alias("doc_id"),
            sanitise_text(text_col).alias("text"),
        )
        partitioned_df = texts.repartitionByRange(
            id_order, substring("text", 1, _PARTITION_KEY_CHARACTERS)
        )
        sorted_df = partitioned_df.sortWithinPartitions(id_order, "text")
        schema = "doc_id long, n_tokens long, file string, offset long"
        doc_offsets = materialize(
            map_batches(sorted_df, write_partition, schema), "placed"
        )
        file_sizes = doc_offsets.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
        file_offsets = with_offsets(file_sizes, asc("file"), col("ids"), "first")
        doc_offsets.join(file_offsets, "file").selectExpr(
            "doc_id", "first + offset AS start", "n_tokens", "file", "offset"
        ).write.parquet(f"{self.path}/documents")
        drop_scratch_tables(doc_offsets, file_offsets)

    def index(self, spark: SparkSession) -> DataFrame:
        """Read each document's stream ``start``, ``n_tokens``, ``file`` and in-file ``offset``."""
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/documents")

    def read(self, entries: DataFrame) -> DataFrame:
        """Return the given index entries with their token ``ids`` read from the files."""

        def to_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                bounds.astype(np.int32), ids.astype(np.int32)
            )

        return self._scan(entries, to_lists, "ids", "array<int>")

    def checksums(self, entries: DataFrame) -> DataFrame:
        """Add ``ids_crc32``, the CRC-32 of each entry's stored ids as little-endian uint32."""

        def to_checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
            return pa.array(
                [zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds)],
                pa.int64(),
            )

        return self._scan(entries, to_checksums, "ids_crc32", "long")

    def _scan(
        self, entries: DataFrame, transform: Callable, output_col: str, output_type: str
    ) -> DataFrame:
        ids_uri = qualify_path(entries.sparkSession, f"{self.path}/ids")

        def read_partition(batches: Batches) -> Batches:
            file_system, ids_dir = _resolve_path(ids_uri)
            for batch in batches:
                file_names = batch["file"].to_numpy(zero_copy_only=False)
                for start, stop in pairwise(run_bounds(file_names)):
                    with file_system.open_input_file(
                        f"{ids_dir}/{file_names[start]}"
                    ) as file:
                        yield from _read_token_batches(
                            PlaneReader(file), batch[start:stop], transform, output_col
                        )

        entries = entries.select("doc_id", "start", "n_tokens", "file", "offset")
        # Index rows are tiny compared with the ids they reference, so pin the partition count.
        # Assign files round-robin: hashing would give some tasks several and leave a third idle.
        part_number = split("file", "-")[1].cast("int")
        partitioned_df = entries.repartitionById(
            get_shuffle_partitions(entries.sparkSession), part_number
        )
        sorted_df = partitioned_df.sortWithinPartitions("start")
        return map_batches(
            sorted_df, read_partition, f"{_INDEX_SCHEMA}, {output_col} {output_type}"
        )


@lru_cache(maxsize=1)
def _load_encoder(tokenizer: TokenizerFile) -> CachingWordEncoder:
    return CachingWordEncoder(load(tokenizer))


def _append_documents(
    writer: PlaneWriter,
    file_name: str,
    docs: pa.RecordBatch,
    tokenizer: TokenizerFile,
    end_id: int,
) -> pa.RecordBatch:
    """Write the token ids for a batch of documents and return their index entries."""
    ids = _load_encoder(tokenizer)(docs["text"])
    bounds = ids.offsets.to_numpy().astype(np.int64)
    offsets = writer.count + bounds + np.arange(len(bounds))
    writer.append(np.insert(ids.values.to_numpy(), bounds[1:], end_id))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(offsets),
            "file": pa.repeat(file_name, len(docs)),
            "offset": offsets[:-1],
        }
    )


def _read_token_batches(
    reader: PlaneReader, entries: pa.RecordBatch, transform: Callable, output_col: str
) -> Batches:
    offsets = entries["offset"].to_pylist()
    sizes = entries["n_tokens"].to_numpy()
    for start, stop in balanced_ranges(sizes, _READ_IDS):
        ids = [
            reader.read(offsets[i], offsets[i] + int(sizes[i]))
            for i in range(start, stop)
        ]
        bounds = np.concatenate([[0], np.cumsum(sizes[start:stop])])
        yield entries[start:stop].append_column(
            output_col, transform(np.concatenate(ids), bounds)
        )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified, unescaped Hadoop path to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(path, safe="/:@"))
