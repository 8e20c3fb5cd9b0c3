"""Jobs that write a batch of reports, each to its own folder under ``output_dir``.

Each report is written atomically. Rerunning with the same ``output_dir`` skips completed reports and writes only the
missing ones. The result lists every output with its row count, obtained by reading it back.
"""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, explode, lit
from pyspark.sql.types import StructType

from slopewise.plans import bodies, measurements, pairs, people, purchases
from slopewise.registry import job
from slopewise.sources import formats
from slopewise.sources.records import PERSON, STUDENT, conform_to_schema
from slopewise.sources.tables import read_lines
from slopewise.storage.folders import Folder, checkpoint, output_folder

log = logging.getLogger(__name__)

ReportChain = Mapping[str, Callable[[], DataFrame]]


@job
def regression_reports_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write statistics and regression reports for the measurement and pair files, skipping completed outputs."""
    points = pairs.read_pairs(spark, data_dir)
    get_stats = cache(lambda: checkpoint(pairs.compute_file_moments(points)))
    return write_reports(
        output_folder(spark, output_dir, "regression-reports"),
        {
            "multivar_csv_statistics": lambda: measurements.multivar_csv_statistics(
                spark, data_dir
            )
        },
        {
            "pair_closed_form_report": lambda: pairs.closed_form_report(
                points, get_stats()
            ),
            "pair_descent_unit_scaled": lambda: pairs.unit_descent_report(get_stats()),
            "pair_descent_predictions": lambda: pairs.unit_descent_predictions(
                points, get_stats()
            ),
            "pair_descent_standardized": lambda: pairs.standardized_descent_report(
                points, get_stats()
            ),
        },
    )


@job
def record_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unknown_as: str | None = None,
) -> DataFrame:
    """Write the typed people, student, body and purchase tables and their reports, skipping completed outputs."""
    folder = output_folder(spark, output_dir, "record-reports")

    def read_output(name: str) -> DataFrame:
        return spark.read.parquet((folder / name).path)

    def conform_valid_records(parsed: DataFrame, schema: StructType) -> DataFrame:
        return conform_to_schema(
            formats.filter_valid_records(parsed), schema, keep=["line_id"]
        )

    def read_people(
        parse: Callable[[DataFrame], DataFrame], file_type: str
    ) -> DataFrame:
        return conform_valid_records(
            parse(people.people_lines(spark, data_dir, file_type, unknown_as)), PERSON
        )

    def read_students() -> DataFrame:
        return conform_valid_records(
            formats.parse_students(read_lines(spark, data_dir, "student_lines")),
            STUDENT,
        )

    return write_reports(
        folder,
        {"people_text_load": lambda: read_people(formats.parse_people_text, "txt")},
        {"people_csv_load": lambda: read_people(formats.parse_people_csv, "csv")},
        {
            "people_json_load": lambda: read_people(formats.parse_people_json, "json"),
            "people_over_fifty": lambda: people.filter_older_than(
                read_output("people_json_load"), 50
            ),
            "people_count_by_age": lambda: people.count_by_age(
                read_output("people_json_load")
            ),
        },
        {"student_tsv_load": read_students},
        {
            "body_csv_load": lambda: bodies.read_bodies(spark, data_dir),
            "body_color_totals": lambda: bodies.color_totals(
                read_output("body_csv_load")
            ),
        },
        {
            "purchase_datetime_column": lambda: purchases.purchase_datetime_column(
                spark, data_dir
            )
        },
    )


def write_reports(folder: Folder, *chains: ReportChain) -> DataFrame:
    """Write any outputs missing from the folder, and return output_name and row_count for every output.

    Outputs within a chain are written sequentially, so later ones can depend on earlier ones. Chains run concurrently
    to keep the cluster busy while one of them finishes a stage.
    """

    def write_missing(chain: ReportChain) -> None:
        for name, build in chain.items():
            if (folder / name).exists():
                log.info("Keeping the finished output %s", name)
            else:
                (folder / name).publish(build())
                log.info("Wrote %s", name)

    with ThreadPoolExecutor(len(chains)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(folder.spark)(write_missing), chain)
            for chain in chains
        ]
    for future in futures:
        future.result()

    names = [name for chain in chains for name in chain]
    # Add an uncounted placeholder row per output so that empty outputs still appear in the result.
    placeholders = folder.spark.range(1, numPartitions=1).select(
        explode(lit(names)), lit(False)
    )
    output_dfs = (
        (folder / name).read(StructType()).select(lit(name), lit(True))
        for name in names
    )
    combined = reduce(DataFrame.union, output_dfs, placeholders).toDF(
        "output_name", "is_row"
    )
    return combined.groupBy("output_name").agg(count_if("is_row").alias("row_count"))
