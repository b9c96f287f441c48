"""Store a corpus as a single stream of token ids, in binary files that support random access.

Documents are range-partitioned and sorted by id, and each task encodes its partition into files of
bounded size. A file consists of little-endian 64-bit words: a magic number; the document count;
the number of leading documents with a null id; the ids; each document's token offsets within the
file; and the tokens as directly addressable codes (see ``addressable_codes``).

Each task attempt writes to unique file names. The Parquet table ``index``, published last, lists
the files from successful attempts and their start offsets in the stream. A lost executor can
therefore leave orphaned files, but never causes missing or duplicate tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import InputError, OutputExistsError
from mailsift.llm.addressable_codes import (
    WORD,
    DirectlyAddressableCodes,
    FetchWords,
    encode,
)
from mailsift.llm.arrays import (
    build_binary_column,
    sizes_to_offsets,
    chunk_slices,
    text_chunk_slices,
)
from mailsift.llm.texts import document_id, document_text
from mailsift.llm.tokenizing import TokenizerSpec, worker_encoder
from mailsift.operators.lookup import Lookup
from mailsift.operators.ordering import with_running_totals
from mailsift.session import parallelism
from mailsift.shipping import ship_package
from mailsift.sources.files import Location, generate_unique_name
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.task_files import resolve_file_system

MAGIC = int.from_bytes(b"TOKDAC01", "little")
INDEX_TABLE = "index"

_WRITTEN_FILES_SCHEMA = (
    "task bigint, number bigint, file string, n_documents bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_CHUNK_BYTES = 6 << 20
_TOKENS_PER_BATCH = 1 << 17
_PAGE_BITS = 20


@dataclass(frozen=True)
class TokenStore:
    """A directory of token files on a file system accessible to both Spark and PyArrow."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: TokenizerSpec,
        file_tokens: int = 1 << 22,
        widths: Sequence[int] | None = None,
    ) -> TokenStore:
        """Tokenize each row's full ``text`` into a new directory, in ascending ``doc_id`` order.

        Files roll over once they reach ``file_tokens`` tokens, and documents are never split.
        Chunk widths are chosen to minimize each file's size unless ``widths`` is given.

        A null or empty text produces only the end id. Null ids sort first, ties on id are broken
        by a hash of the text, and duplicate rows are preserved. Other columns are ignored, and
        empty input produces a store with no token files.
        """
        spark = docs.sparkSession
        snapshot = Snapshot.blank(spark, path)
        if snapshot.version:
            raise OutputExistsError(
                f"{path} already holds an output; choose a new path"
            )
        snapshot.root.make_folder()
        ship_package(spark)
        uri = snapshot.root.path
        broadcast_spec = spark.sparkContext.broadcast(tokenizer)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for file_number, chunk in enumerate(
                _iter_tokenized_chunks(batches, broadcast_spec.value, file_tokens)
            ):
                file_name = (
                    generate_unique_name(f"part-{partition_id:06d}-{file_number:05d}")
                    + ".dac"
                )
                chunk.write(f"{uri}/{file_name}", widths)
                row = (
                    partition_id,
                    file_number,
                    file_name,
                    len(chunk.sizes),
                    len(chunk.tokens),
                )
                yield pa.record_batch(
                    [[value] for value in row], _column_names(_WRITTEN_FILES_SCHEMA)
                )

        sort_keys = "doc_id", F.xxhash64("text")
        files_df = (
            docs.select(document_id(), document_text())
            .repartitionByRange(parallelism(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_files, _WRITTEN_FILES_SCHEMA)
        )
        offsets_df = with_running_totals(
            files_df, F.col("task"), ["number"], ["n_tokens"]
        )
        index_df = offsets_df.selectExpr(
            "file", "n_tokens_before AS start", "n_documents", "n_tokens"
        )
        snapshot.put(INDEX_TABLE, index_df).with_info(end_id=tokenizer.end_id).publish()
        return cls(spark, uri)

    def files(self) -> DataFrame:
        """Return the index: each ``file`` name, its ``start`` offset in the stream and its sizes."""
        snapshot = Snapshot.latest(self.spark, self.path)
        if INDEX_TABLE not in snapshot:
            raise InputError(f"{self.path} holds no finished token store")
        return snapshot.table(INDEX_TABLE)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from the files.

        ``ids`` is a binary column with one little-endian unsigned 32-bit integer per token.
        """
        ship_package(self.spark)
        uri = Location(self.spark, self.path).path

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_token_file(f"{uri}/{entry['file']}") as file:
                    yield from file.documents(entry["start"])

        return (
            self.files()
            .repartition(parallelism(self.spark))
            .mapInArrow(read_files, _DOCUMENTS_SCHEMA)
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each row whose ``position`` is in range.

        Each lookup reads only a few 64-bit words and does not decode the surrounding tokens.
        """
        ship_package(self.spark)
        uri = Location(self.spark, self.path).path
        start = F.col("start")
        end = F.expr("start + n_tokens")
        position = F.col("position")
        pages = F.sequence(
            F.shiftright(start, _PAGE_BITS), F.shiftright(end - 1, _PAGE_BITS)
        )
        page_index_df = (
            self.files()
            .select(
                F.explode(pages).alias("page"),
                F.struct("file", start, end.alias("end")),
            )
            .toDF("page", "entry")
            .groupBy("page")
            .agg(F.collect_list("entry").alias("entries"))
        )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                token_ids = []
                for file_name, file_rows in groupby(
                    batch.to_pylist(), key=lambda row: row["file"]
                ):
                    with open_token_file(f"{uri}/{file_name}") as file:
                        token_ids += [
                            file.tokens[row["position"] - row["start"]]
                            for row in file_rows
                        ]
                yield batch.select(["position"]).append_column(
                    "token_id", np.array(token_ids, np.int64)
                )

        paged_df = positions.select(position.cast("bigint"))
        paged_df = paged_df.withColumn("page", F.shiftright(position, _PAGE_BITS))
        matching_entries = F.filter(
            "entries", lambda entry: position.between(entry.start, entry.end - 1)
        )
        return (
            Lookup.measured(page_index_df, "page")
            .attach(paged_df)
            .select("position", F.inline(matching_entries))
            .sortWithinPartitions("position")
            .mapInArrow(read_tokens, "position bigint, token_id bigint")
        )


class TokenFile:
    """An open token file. ``tokens[i]`` reads a single token and ``tokens.read`` reads a range."""

    def __init__(self, fetch: FetchWords):
        magic, self._documents, self._without_id = fetch(0, 3).tolist()
        if magic != MAGIC:
            raise InputError("this is not a token file")
        self._fetch, codes_offset = fetch, 4 + 2 * self._documents
        self.tokens = DirectlyAddressableCodes(
            lambda start, stop: fetch(codes_offset + start, codes_offset + stop)
        )

    def documents(self, start: int) -> Iterator[pa.RecordBatch]:
        """Yield this file's ``TokenStore.documents`` rows, given its stream offset ``start``."""
        metadata = self._fetch(3, 4 + 2 * self._documents).astype(np.int64)
        doc_ids = pa.array(
            metadata[: self._documents],
            mask=np.arange(self._documents) < self._without_id,
        )
        doc_offsets = metadata[self._documents :]
        for row_slice in chunk_slices(np.diff(doc_offsets), _TOKENS_PER_BATCH):
            offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
            tokens = self.tokens.read(offsets[0], offsets[-1]).astype("<u4", copy=False)
            packed_tokens = build_binary_column(
                tokens.view(np.uint8), 4 * (offsets - offsets[0])
            )
            columns = [
                doc_ids[row_slice],
                start + offsets[:-1],
                np.diff(offsets),
                packed_tokens,
            ]
            yield pa.record_batch(columns, _column_names(_DOCUMENTS_SCHEMA))


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file by path or URI. Spark is not required, so data loaders can use this."""
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as source:

        def fetch(start: int, stop: int) -> np.ndarray:
            return np.frombuffer(
                source.read_at(8 * (stop - start), 8 * start), WORD, stop - start
            )

        yield TokenFile(fetch)


@dataclass(frozen=True)
class _TokenizedChunk:
    """The ids, token counts and concatenated tokens of consecutive documents."""

    ids: pa.Array
    sizes: np.ndarray
    tokens: np.ndarray

    def __add__(self, other: _TokenizedChunk) -> _TokenizedChunk:
        doc_ids = pa.concat_arrays([self.ids, other.ids])
        return _TokenizedChunk(
            doc_ids,
            np.append(self.sizes, other.sizes),
            np.append(self.tokens, other.tokens),
        )

    def split(self, min_tokens: int) -> tuple[_TokenizedChunk, _TokenizedChunk]:
        """Split at the first document boundary with at least ``min_tokens`` tokens before it."""
        offsets = sizes_to_offsets(self.sizes)
        split_at = int(np.searchsorted(offsets, min_tokens))
        head = _TokenizedChunk(
            self.ids[:split_at], self.sizes[:split_at], self.tokens[: offsets[split_at]]
        )
        return head, _TokenizedChunk(
            self.ids[split_at:], self.sizes[split_at:], self.tokens[offsets[split_at] :]
        )

    def write(self, uri: str, widths: Sequence[int] | None) -> None:
        """Write these documents to a single token file."""
        header = np.array([MAGIC, len(self.ids), self.ids.null_count])
        doc_ids = self.ids.fill_null(0).to_numpy()
        file_system, path = resolve_file_system(uri)
        with file_system.open_output_stream(path) as sink:
            for section in (
                header,
                doc_ids,
                sizes_to_offsets(self.sizes),
                encode(self.tokens, widths),
            ):
                sink.write(section.astype(WORD, copy=False).data)


def _iter_tokenized_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerSpec, file_tokens: int
) -> Iterator[_TokenizedChunk]:
    pending = _TokenizedChunk(
        pa.array([], pa.int64()), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    )
    sub_batches = (
        batch[rows]
        for batch in batches
        for rows in text_chunk_slices(batch["text"], _CHUNK_BYTES)
    )
    with worker_encoder(tokenizer) as encoder:
        for sub_batch in sub_batches:
            tokens, sizes = encoder.encode(sub_batch["text"])
            pending += _TokenizedChunk(sub_batch["doc_id"], sizes, tokens)
            while len(pending.tokens) >= max(file_tokens, 1):
                full_chunk, pending = pending.split(max(file_tokens, 1))
                yield full_chunk
    if len(pending.ids):
        yield pending


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]
