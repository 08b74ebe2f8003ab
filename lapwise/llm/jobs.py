"""Jobs that run the operators with production settings on the tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each stored
as ``<table>.parquet``. Token ids and other long arrays are reported as digests, which is enough to compare two runs;
the underlying operators return the full arrays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import (
    bpe,
    chunk_dedup,
    conversation_overlap,
    licenses,
    main_text,
    near_dedup,
    packing,
    periodic_runs,
    prefix_trie,
    quality,
    quality_assessment,
    quality_model,
    sharding,
    surrogates,
    vector_search,
)
from lapwise.llm.columns import text_or_empty
from lapwise.llm.digests import hash_id_lists
from lapwise.llm.segments import resolve_tokenizer_path
from lapwise.sources.files import get_size_bytes
from lapwise.sources.workspace import materialize

N_SHARDS = 8
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
VECTOR_SCALE = 256
QUERY_STRIDE = 50
N_NEIGHBOURS = 5
HOLDOUT_MODULUS = 5
QUALITY_THRESHOLD = 0.3
SECRET_CONFIG_KEY = "spark.lapwise.surrogate.secret"

# Spark's minimum file split size. A table with fewer bytes than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table. Small tables are repartitioned across all cores by their first column, the id."""
    path = f"{data_dir}/{table}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(n_cores, df.columns[0])
        if get_size_bytes(spark, path) < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's secret key for surrogate generation. The default is public, so override it for real data."""
    return spark.conf.get(SECRET_CONFIG_KEY, "lapwise")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_with_surrogates(docs, get_surrogate_secret(spark))


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count and stratified by source."""
    text_bytes = text_or_empty("text").cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        materialize(manifest, "manifest"),
        N_SHARDS,
        key_columns=["doc_id", "text_crc32"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks that also occur in an earlier document and report what was removed."""
    return chunk_dedup.remove_duplicate_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails the base rules (too short, repetitive) and whether it is kept."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in quality.BASE_RULES])
    )
    return quality.assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (five-word shingles, 0.75 similarity) and flag each cluster's representative."""
    return near_dedup.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MIT, Apache and GPL mentions, all its licence labels and its highest template coverage."""
    base_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*licenses.BASE_PHRASES)
    )
    return (
        licenses.scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", base_mentions)
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(base) AS BIGINT) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(
        with_checksums, SEQUENCE_TOKENS, key_columns=["doc_id", "piece", "ids_crc32"]
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_layout`` on all documents."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def write_training_shards(
    docs: DataFrame,
    path: str,
    n_shards: int = N_SHARDS,
    tokenizer_dir: str | None = None,
) -> None:
    """Tokenize and pack documents into sequences, then write them to a new directory as shuffled, balanced shards.

    Each row has the columns of ``packing.assemble_sequences``; ``ids`` are little-endian unsigned 32-bit integers.
    """
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    sequences = materialize(
        packing.assemble_sequences(packing.pack(pieces, SEQUENCE_TOKENS)), "sequences"
    )
    sharded = sharding.assign_shards(
        sequences.withColumn("source", F.lit(0)), n_shards, key_columns=["sequence_id"]
    )
    sharding.write_shards(sharded.drop("source"), path)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding, quantised to steps of 1/256.

    Vectors with a null or non-finite component are excluded from the search.
    """
    scale_expr = (
        f"transform(embedding, x -> CAST(x AS DOUBLE) * {VECTOR_SCALE}) AS vector"
    )
    vectors = read_table(spark, data_dir, "embeddings").selectExpr("vec_id", scale_expr)
    return vector_search.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model and return each document's score and prediction. A fifth are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    model = quality_model.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality_model.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def held_out_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``quality_scores`` against the held-out labels."""
    scored = materialize(
        quality_scores(spark, data_dir).filter("held_out"), "held-out-scores"
    )
    curve = quality_assessment.compute_threshold_curve(
        scored, read_table(spark, data_dir, "labels")
    )
    return quality_assessment.compute_metrics(curve, QUALITY_THRESHOLD)


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and the collapsed text."""
    longest_expr = "array_min(transform(runs, run -> struct(-run.length AS shortness, run.start, run.period))) AS longest"
    lines_expr = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    irregular_whitespace = r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+"
    words = F.btrim(
        F.regexp_replace(text_or_empty("collapsed"), irregular_whitespace, " ")
    )
    with_runs = periodic_runs.find_runs(docs.select("doc_id", "text"))
    return with_runs.select(
        "doc_id", "runs", F.expr(longest_expr), words.alias("words")
    ).selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "longest.start",
        "-longest.shortness AS length",
        "longest.period",
        "-1000 * longest.shortness DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(words, 256) AS collapsed_sha256",
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_periodic_run_report`` on all documents."""
    return build_periodic_run_report(read_table(spark, data_dir, "documents"))


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the conversations ending there. Each byte counts as one token."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    return nodes.join(
        hash_id_lists(ends, "node", "conv_id"), "node", "left"
    ).selectExpr(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_bytes AS saved_tokens",
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_trie_report`` on all conversations."""
    return build_trie_report(read_table(spark, data_dir, "conversations"))


def conversation_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each conversation is contained in another and how many of its turns are new."""
    trie = prefix_trie.prefix_trie(read_table(spark, data_dir, "conversations"))
    return conversation_overlap.compute_conversation_overlaps(trie)
