"""DuckDB reference queries for the `slopewise.plans.reports` jobs."""

from slopewise.plans import (
    bodies_sql,
    measurements_sql,
    pairs_sql,
    people_sql,
    purchases_sql,
    students_sql,
)


def _build_row_counts_sql(**queries: str) -> str:
    counts = (
        f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({sql})"
        for name, sql in queries.items()
    )
    return " UNION ALL ".join(counts)


REGRESSION_REPORT_ROW_COUNTS = _build_row_counts_sql(
    multivar_csv_statistics=measurements_sql.PREDICTOR_STATISTICS,
    pair_closed_form_report=pairs_sql.CLOSED_FORM_REPORT,
    pair_descent_unit_scaled=pairs_sql.UNIT_DESCENT_FITS,
    pair_descent_predictions=pairs_sql.UNIT_DESCENT_PREDICTIONS,
    pair_descent_standardized=pairs_sql.STANDARDIZED_DESCENT_FITS,
)

RECORD_REPORT_ROW_COUNTS = _build_row_counts_sql(
    people_text_load=people_sql.TEXT_PEOPLE,
    people_csv_load=people_sql.CSV_PEOPLE,
    people_json_load=people_sql.JSON_PEOPLE,
    people_over_fifty=people_sql.OVER_FIFTY,
    people_count_by_age=people_sql.COUNT_BY_AGE,
    student_tsv_load=students_sql.STUDENTS,
    body_csv_load=bodies_sql.BODIES,
    body_color_totals=bodies_sql.COLOR_TOTALS,
    purchase_datetime_column=purchases_sql.DATETIME_BY_CUSTOMER,
)
