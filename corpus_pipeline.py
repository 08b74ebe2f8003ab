"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the corpus directory. All but the last
preserve the input columns and keep ``n_chars`` in sync with the text. Texts are never truncated, whatever their length.
Additional columns may be null or have any name, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import chunk_dedup, jobs, near_dedup, quality, surrogates
from lapwise.llm.columns import unnest_row
from lapwise.sources.workspace import materialize_step, release


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to the document text, nesting the other columns in a struct to isolate them from it."""
    passthrough_struct = F.struct("*").withField("text", F.lit(None).cast("string"))
    transformed_df = operator(
        docs.select("doc_id", "text", passthrough_struct.alias("row"))
    )
    output_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        output_columns["n_chars"] = F.length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return unnest_row(transformed_df, output_columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Null and empty texts are dropped; duplicate rows pass or fail together."""
    return quality.filter_by_quality(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Duplicate rows are reduced to one. Rows with no words or a null ID belong to no cluster and are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages after their first occurrence, and drop documents that lose all their words.

    Null and empty texts are unchanged, duplicate rows get identical edits, and null IDs sort first.
    """
    should_keep = (F.col("n_removed_bytes") == 0) | F.col("text").rlike(r"\S")
    return _apply_text_operator(
        docs, lambda df: chunk_dedup.remove_duplicate_chunks(df).filter(should_keep)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, including null, empty and duplicate ones."""
    return _apply_text_operator(
        docs,
        lambda df: surrogates.replace_with_surrogates(
            df, jobs.get_surrogate_secret(spark)
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2048-token sequence.

    A null or empty text counts as a one-token chunk. Duplicate rows and rows with a null ID are all packed.
    """
    return jobs.build_packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("pii_surrogates", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        previous_docs = docs
        docs = materialize_step(partial(stage, spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_training_data(
    spark: SparkSession, sf_dir: str, path: str, n_shards: int = jobs.N_SHARDS
) -> None:
    """Run the same cleaning stages as ``run``, then write the packed sequences as shards."""
    jobs.write_training_shards(
        _apply_stages(STAGES[:-1], spark, sf_dir), path, n_shards
    )
