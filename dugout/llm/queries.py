"""Queries that run each operator with its production settings on a full table from a data directory.

Texts, spans and ids are reported as counts and digests so that two runs can be compared row by row. Tokenizers
are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from dugout.llm import quality
from dugout.llm.bpe import encode_texts
from dugout.llm.conversation_trie import build_trie, index_turns, with_end_digests
from dugout.llm.corpus import read_conversations, read_documents, read_pages
from dugout.llm.exact_dedup import find_exact_duplicates
from dugout.llm.language_model import score_texts
from dugout.llm.packing import explode_pieces, pack_sequences
from dugout.llm.phrases import mine_phrases, score_collocations, top_collocations
from dugout.llm.pii import BASE_RECOGNIZERS, find_pii
from dugout.llm.simhash import find_near_duplicates
from dugout.llm.substring_dedup import remove_repeated_passages
from dugout.llm.token_counts import count_tokens
from dugout.llm.token_store import read_token_store, write_token_store
from dugout.llm.tokenizer import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from dugout.llm.warc_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from dugout.llm.warc_writer import write_archives
from dugout.sources.storage import read_current
from dugout.workspace import new_scratch_dir


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts for the four base PII kinds, a digest of those spans, and all ``spans``."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a previously seen 20-gram, and hash the remaining text."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir), width=20)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each document piece."""
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return explode_pieces(
        pack_sequences(read_documents(spark, data_dir), tokenizer, capacity=4096)
    ).drop("ids")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read back each document's offset, token count and checksum."""
    path = output_dir or new_scratch_dir(spark, "tokens")
    write_token_store(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return encode_texts(
        read_documents(spark, data_dir), tokenizer, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's main quality metrics and its results under the base and current policies."""
    return quality.build_metrics_table(
        read_documents(spark, data_dir), output_dir
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.passes(quality.BASE_POLICY)).alias("base_failed"),
        quality.passes(quality.CURRENT_POLICY).alias("kept"),
        "failure_bits",
    )


def quality_rule_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the documents that fail each quality rule, and the documents and words that only that rule rejects.

    If ``output_dir`` points to a pipeline run's output, its metrics table is read instead of the documents.
    """
    if output_dir:
        return quality.compute_rule_ablation(
            read_current(spark, output_dir, quality.METRICS_TABLE)
        )
    return quality.compute_rule_ablation(
        quality.build_metrics_table(read_documents(spark, data_dir))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    components_df = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 90% of the documents."""
    return score_texts(
        read_documents(spark, data_dir),
        learn_from=crc32(col("doc_id").cast("string")) % 10 != 0,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to packaged WARC archives, then read back each page's record."""
    path = output_dir or new_scratch_dir(spark, "archives")
    write_archives(read_pages(spark, data_dir), path, min_revisit_bytes=0)
    records = resolve_revisits(read_records(read_index(list_packages(spark, path))))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its members, its subtree and the text saved by sharing it."""
    return with_end_digests(
        build_trie(index_turns(read_conversations(spark, data_dir)))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds 4,096 tokens."""
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > 4096)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words, among those occurring at least 30 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its lowest-scoring
    split, and ``n`` is the language's total word count.
    """
    frequent_phrases = mine_phrases(
        read_documents(spark, data_dir), min_count=30, max_words=4
    )
    return top_collocations(
        score_collocations(frequent_phrases.counts, subsumed_percent=80), 2000
    ).selectExpr(
        *("lang", "bigint(rank) AS rank", "phrase"),
        *(
            "count AS a",
            "left_count AS l",
            "right_count AS r",
            "total_words AS n",
            "score",
        ),
    )
