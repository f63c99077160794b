"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, PII masking, packing.

Each stage takes a session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names.

The first stage drops null, empty and very short texts. When run standalone, later stages treat null text as
empty. No stage drops or truncates a text because it is long, or drops a row because another column is null. The
second stage keeps exactly one of each set of duplicate rows, and empty input yields empty output at every stage.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length
from pyspark.sql.types import NumericType

from dugout import workspace
from dugout.cli import main
from dugout.llm.corpus import read_documents
from dugout.llm.exact_dedup import drop_exact_duplicates
from dugout.llm.packing import explode_pieces, pack_sequences
from dugout.llm.pii import mask_pii
from dugout.llm.quality import drop_low_quality
from dugout.llm.simhash import drop_near_duplicates
from dugout.llm.tokenizer import WORD_TOKENIZER, resolve_tokenizer_path
from dugout.sources.files import list_data_files
from dugout.sources.storage import find_latest_versions, write_version


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep documents that pass the current quality policy. If ``output_dir`` is set, write the full ledger there."""
    return drop_low_quality(docs, output_dir=output_dir)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance at most 3) and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` if it is present and numeric."""
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns or not isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").try_cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per piece with its token ``ids`` and position."""
    return explode_pieces(
        pack_sequences(docs, resolve_tokenizer_path(WORD_TOKENIZER), capacity=4096)
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack),
]


def _run_stage(
    function: Callable[..., DataFrame], sf_dir: str, docs: DataFrame, **settings: str
) -> DataFrame:
    return function(docs.sparkSession, docs, sf_dir, **settings)


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the committed result from ``folder``, computing and writing it first if none exists."""
    with workspace.scratch(spark):
        version_paths = find_latest_versions(spark, folder) or [
            write_version(compute(), folder)
        ]
    return spark.read.parquet(*version_paths)


def _check_input_fingerprint(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Record a digest of the input files, including sizes and timestamps, or validate it against the stored one."""
    files_df = list_data_files(spark, f"{sf_dir}/documents.parquet")
    digest_path = f"{output_dir}/_INPUT"
    (digest,) = files_df.selectExpr(
        "concat_ws(':', count(*), hex(bit_xor(xxhash64(file, stamp))))"
    ).first()
    if not workspace.exists(spark, digest_path):
        workspace.publish_text(spark, digest_path, digest)
    elif workspace.read_text(spark, digest_path) != digest:
        raise ValueError(
            f"{output_dir} holds the stages of other documents than those now in {sf_dir}"
        )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each result as Parquet.

    With ``output_dir``, results are persisted in one subdirectory per stage plus one for the quality ledger, and an
    interrupted run resumes after its last completed stage. Resuming with different input is an error. Without it,
    each intermediate result is deleted once the next is written, and the last is kept until the application exits.
    """
    docs = read_documents(spark, sf_dir)
    if not output_dir:
        return workspace.apply_staged_steps(
            docs, [partial(_run_stage, function, sf_dir) for _, function in STAGES]
        )
    _check_input_fingerprint(spark, sf_dir, output_dir)
    for name, function in STAGES:
        stage_kwargs = (
            {"output_dir": output_dir} if function is apply_quality_rules else {}
        )
        docs = _load_or_compute(
            spark,
            f"{output_dir}/{name}",
            partial(_run_stage, function, sf_dir, docs, **stage_kwargs),
        )
    return docs


if __name__ == "__main__":
    main(jobs=[run])
