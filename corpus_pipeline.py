"""Pipeline that turns raw documents into compressed token ids for training.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
but the last preserves its input schema, regardless of column names. Null texts are treated as empty,
null and duplicate ids pass through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from balancete.cli import main
from balancete.llm.attempts import is_committed, load_or_compute
from balancete.llm.decontamination import drop_contaminated
from balancete.llm.jobs import token_digests
from balancete.llm.mixing import assign_weights_round_robin, mix_sources
from balancete.llm.near_duplicates import drop_near_duplicates
from balancete.llm.quality import drop_low_quality
from balancete.llm.tables import read_documents, read_text_table, get_table_version
from balancete.llm.token_files import write_token_files
from balancete.sinks.folders import SharedPath, create_scratch_folder
from balancete.sinks.outputs import Outputs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including empty documents."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by fingerprint (Hamming distance <= 3) and keep one row per cluster, with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to 150% of the word count with round-robin weights 3, 1, 2. A document sampled twice has two rows."""
    return mix_sources(docs, assign_weights_round_robin(docs), share=1.5, max_copies=2)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each row's position, length and checksum."""
    tokens_uri = (Outputs(spark, output_dir).folder / "tokens").uri
    write_token_files(docs, tokens_uri)
    return token_digests(spark, tokens_uri)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output for the next.

    With ``output_dir``, intermediate results are kept under ``stages`` and a restarted run resumes
    after the last completed stage. An output directory created from different input files is rejected.
    """
    output = Outputs(spark, output_dir).folder
    if output_dir:
        _record_or_verify_inputs(
            output,
            "".join(
                f"{get_table_version(spark, sf_dir, table)}\n"
                for table in ("documents", "benchmark")
            ),
        )
    if is_committed(output / "tokens"):
        return token_digests(spark, (output / "tokens").uri)

    stages_dir = output / "stages" if output_dir else create_scratch_folder(spark)
    docs = read_documents(spark, sf_dir)
    *transform_stages, (_, write_stage) = STAGES
    for name, transform in transform_stages:
        docs = load_or_compute(
            stages_dir / name, partial(transform, spark, docs, sf_dir)
        )
    return write_stage(spark, docs, sf_dir, output.uri)


def _record_or_verify_inputs(output: SharedPath, input_versions: str) -> None:
    """Record the input versions for a new output directory, or verify that they match on a rerun."""
    manifest = output / "inputs.txt"
    if not manifest.exists() and not is_committed(output / "tokens"):
        manifest.create_text(input_versions)
    if not manifest.exists() or manifest.read_text() != input_versions:
        raise FileExistsError(
            f"{output.uri} holds results of other inputs. Choose a new output folder."
        )


if __name__ == "__main__":
    main(jobs={"pipeline": run}, program="corpus_pipeline.py")
