"""Binary storage for token ids, with each document compressed independently using a shared zstandard dictionary.

Short documents compress poorly on their own, and compressing many together would force a reader to decompress
them all to get one. The dictionary captures their common content, so any document can be fetched with a single
range read. A store is a directory containing::

    dictionary.zstd   trained on a bounded sample of serialized id arrays
    data/*.tokens     a magic number, the dictionary's SHA-256, then one frame per document by ascending doc_id
    index/            Parquet: doc_id, start, n_tokens, and the file, offset and length of the document's frame
    manifest.json     the token id dtype, the dictionary's SHA-256 and totals; written last

Each document is stored as its token ids plus an end id, so a null or empty text is just the end id. Texts are never
truncated. Every row is stored: null doc ids sort last, and duplicate doc ids are ordered by a hash of the text.
An empty corpus produces a valid, empty store.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    left,
    lit,
    xxhash64,
)

from dugout.layouts import to_ddl
from dugout.llm.batches import (
    sizes_to_offsets,
    rebatch_by_bytes,
    slice_by_size,
    find_equal_runs,
)
from dugout.llm.corpus import select_id_and_text, get_shuffle_partitions
from dugout.llm.files import (
    task_attempt_filename,
    create,
    resolve_new_path,
    open_random_access,
    read_range,
    read_ranges,
)
from dugout.llm.tokenizer import END_ID, Encoder, broadcast_encoder
from dugout.operators.rows import create_local_dataframe
from dugout.workspace import qualify_path, staged

_MAGIC = b"TOKZSTD1"
_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, length bigint"
_DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "ids": "binary",
}
_ZSTD_LEVEL = 3

# A dictionary helps most at the start of a frame, so it is trained on a prefix of each sampled text.
_SAMPLED_CHARS = 1024


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=_ZSTD_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which can be any bytes.
        return _MAGIC + b"".join(samples)[:size]


def _sample_texts(texts_df: DataFrame, size: int) -> pa.Array:
    sample_df = texts_df.select(left("text", lit(_SAMPLED_CHARS))).sample(
        min(1.0, size / max(texts_df.count(), 1)), seed=0
    )
    return pa.array([text for (text,) in sample_df.collect()][:size], pa.string())


def _make_frame_writer(
    path: str, dictionary: bytes, tokenize: Callable[[pa.Array], list[np.ndarray]]
) -> Callable:
    """Return a function that writes a partition to one file and yields its index, with file-relative ``start``."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_bytes(batches)
        if (first_batch := next(rebatched, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            _ZSTD_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        filename = task_attempt_filename("tokens")
        tokens_written = 0
        with create(f"{path}/data/{filename}") as file:
            file.write(_MAGIC + sha256(dictionary).digest())
            for batch in chain([first_batch], rebatched):
                documents = tokenize(batch["text"])
                frames = [compressor.compress(ids) for ids in documents]
                counts, lengths = [len(ids) for ids in documents], [
                    len(frame) for frame in frames
                ]
                starts, offsets = tokens_written + sizes_to_offsets(
                    counts
                ), file.tell() + sizes_to_offsets(lengths)
                file.write(b"".join(frames))
                tokens_written = starts[-1]
                locations = {
                    "file": [filename] * len(batch),
                    "offset": offsets[:-1],
                    "length": lengths,
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": starts[:-1],
                        "n_tokens": counts,
                        **locations,
                    }
                )

    return write_partition


def _write_index(index_df: DataFrame, path: str) -> dict[str, int]:
    """Write the index with global ``start`` offsets and return the totals. Only one row per file is collected."""
    file_stats = sorted(
        index_df.groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"), count("*").alias("docs"))
        .collect()
    )
    *base_offsets, total_tokens = accumulate(
        (stats.tokens for stats in file_stats), initial=0
    )
    rows = [
        (stats.file, base_offset)
        for stats, base_offset in zip(file_stats, base_offsets, strict=True)
    ]
    offsets_df = broadcast(
        create_local_dataframe(
            index_df.sparkSession, rows, "file string, before bigint"
        )
    )
    global_index_df = index_df.join(offsets_df, "file").withColumn(
        "start", col("before") + col("start")
    )
    global_index_df.select(index_df.columns).write.parquet(f"{path}/index")
    return {
        "documents": sum(stats.docs for stats in file_stats),
        "tokens": total_tokens,
    }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    sample_docs: int = 1000,
    dictionary_bytes: int = 2**15,
) -> None:
    """Tokenize a corpus into a new store, with at most one file per shuffle partition.

    The dictionary is trained on at most ``sample_docs`` rows. It affects file sizes, not the stored token ids.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    path = resolve_new_path(spark, path)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    driver_encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_type = (
        "<u2"
        if max(end_id, *driver_encoder.tokenizer.get_vocab().values()) < 2**16
        else "<u4"
    )

    def tokenize(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
        return [ids.astype(id_type) for ids in encoder.encode_documents(texts, end_id)]

    samples = [
        ids.tobytes()
        for ids in tokenize(driver_encoder, _sample_texts(texts_df, sample_docs))
    ]
    dictionary = _train_dictionary(samples, dictionary_bytes)
    with create(f"{path}/dictionary.zstd") as file:
        file.write(dictionary)

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = _make_frame_writer(
        path, dictionary, lambda texts: tokenize(get_encoder(), texts)
    )
    with staged(sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA)) as index_df:
        totals = _write_index(index_df, path)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        **totals,
    }
    with create(f"{path}/manifest.json") as file:
        file.write(json.dumps(manifest, indent=2).encode())


def read_token_store(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Return each stored document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A predicate on the index, such as ``doc_id = 7``, reads
    only the matching frames. An incomplete store, a mismatched dictionary or a corrupt frame raises an error.
    """
    path = qualify_path(spark, path)
    with open_random_access(
        f"{path}/manifest.json"
    ) as manifest_file, open_random_access(f"{path}/dictionary.zstd") as dict_file:
        manifest = json.loads(manifest_file.read())
        dictionary = dict_file.read()
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} is not the one that the store was written with"
        )
    header = _MAGIC + sha256(dictionary).digest()

    def read_frames(
        entries: pa.RecordBatch, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[pa.RecordBatch]:
        filename = entries["file"][0].as_py()
        with open_random_access(f"{path}/data/{filename}") as file:
            if read_range(file, 0, len(header)) != header:
                raise ValueError(
                    f"{filename} was not written with this store's dictionary"
                )
            for batch in (entries[rows] for rows in slice_by_size(entries["n_tokens"])):
                frames = read_ranges(
                    file, batch["offset"].to_pylist(), batch["length"].to_pylist()
                )
                documents = [
                    np.frombuffer(decompressor.decompress(frame), manifest["id_type"])
                    for frame in frames
                ]
                counts, uint32_ids = [len(ids) for ids in documents], [
                    ids.astype("<u4").tobytes() for ids in documents
                ]
                yield pa.record_batch(
                    [batch["doc_id"], batch["start"], counts, uint32_ids],
                    list(_DOCUMENTS_SCHEMA),
                )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            for rows in find_equal_runs(batch["file"].to_numpy(zero_copy_only=False)):
                yield from read_frames(batch[rows], decompressor)

    # Repartition because the index is far smaller than the data, so its input splits would leave most cores idle.
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index").filter(where)
    partitioned_df = index_df.repartition(
        get_shuffle_partitions(index_df), "file"
    ).sortWithinPartitions("file", "offset")
    return partitioned_df.mapInArrow(read_partition, to_ddl(_DOCUMENTS_SCHEMA))
