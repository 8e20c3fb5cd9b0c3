"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the input table directory, and processes the full output
of the previous stage. All but the last return rows of `docs` with the schema unchanged, regardless of column names.
Empty input produces empty output. See the operators in `slopewise.llm` for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slopewise.llm.decontamination import find_contamination
from slopewise.llm.jobs import mix_with_cyclic_weights, token_checksums, tokenize
from slopewise.llm.near_duplicates import find_near_duplicates
from slopewise.llm.quality_rules import evaluate_quality
from slopewise.llm.token_store import TokenStore
from slopewise.sources.tables import read_raw_table
from slopewise.storage.folders import Folder, output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts always fail."""
    return evaluate_quality(docs).kept_documents()


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per cluster and one copy of any duplicate row."""
    return find_near_duplicates(docs).kept_documents()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    return find_contamination(
        docs, read_raw_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Copies keep their id, and null counts as its own source."""
    return mix_with_cyclic_weights(docs).documents()


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return the checksums. Null text is treated as empty.

    If an interrupted run already completed the files in `token_dir`, they are reused.
    """
    folder = output_folder(spark, token_dir, "tokens")
    return token_checksums(
        TokenStore(spark, folder.path)
        if folder.exists()
        else tokenize(docs, folder.path)
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to a directory named after the stage and read back by the next one. Token
    files go to ``token_store``. Rerunning with the same `output_dir` resumes after the last completed stage.
    Resuming raises ValueError if the input files have changed, because the completed stages would be stale.
    """
    folder = output_folder(spark, output_dir, "corpus")
    if output_dir:
        _validate_inputs_unchanged(folder / "inputs", sf_dir)
    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_folder = folder / name
        if not stage_folder.exists():
            options = (
                {"token_dir": (folder / "token_store").path}
                if stage is write_token_files
                else {}
            )
            stage_folder.publish(stage(spark, docs, sf_dir, **options))
        docs = spark.read.parquet(stage_folder.path)
    return docs


def _validate_inputs_unchanged(manifest: Folder, sf_dir: str) -> None:
    """Check input file names, sizes and modification times against the manifest, or write it on the first run."""

    def read_file_metadata(table: str) -> DataFrame:
        metadata_columns = [
            f"_metadata.{field}"
            for field in ("file_name", "file_size", "file_modification_time")
        ]
        return read_raw_table(manifest.spark, sf_dir, table).select(
            lit(table).alias("table"), *metadata_columns
        )

    files = (
        read_file_metadata("documents")
        .union(read_file_metadata("benchmark"))
        .distinct()
    )
    if not manifest.exists():
        manifest.publish(files)
        return
    file_counts = (
        files.union(manifest.read(files.schema)).groupBy(*files.columns).count()
    )
    if changed := file_counts.where("count = 1").first():
        raise ValueError(
            f"{changed.file_name} of {changed.table} has changed since the run began; use a new output_dir"
        )
