"""Map each job that can be expressed in DuckDB SQL to its reference query."""

from slopewise.plans import (
    bodies,
    bodies_sql,
    input_checks,
    input_checks_sql,
    measurements,
    measurements_sql,
    monthly_fits,
    monthly_fits_sql,
    observations,
    observations_sql,
    pairs,
    pairs_sql,
    people,
    people_sql,
    point_descents,
    point_descents_sql,
    points,
    points_sql,
    purchases,
    purchases_sql,
    reports,
    reports_sql,
    students,
    students_sql,
    study_errors,
    study_errors_sql,
    study_fits,
    study_fits_sql,
    supplied_models,
    supplied_models_sql,
    users,
    users_sql,
    vector_cells,
    vector_cells_sql,
)
from slopewise.streaming import (
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    training,
    training_sql,
)

SQL_BY_JOB = {
    bodies.body_csv_load: bodies_sql.BODIES,
    bodies.body_csv_as_text: bodies_sql.TEXT_BY_HEADER,
    bodies.body_csv_type_profile: bodies_sql.TYPE_PROFILE,
    bodies.body_color_totals: bodies_sql.COLOR_TOTALS,
    bodies.body_volume: bodies_sql.VOLUMES,
    bodies.body_material_volumes: bodies_sql.MATERIAL_VOLUMES,
    bodies.body_csv_clean: bodies_sql.BODY_RECORDS,
    input_checks.regression_input_report: input_checks_sql.LINE_COUNTS,
    input_checks.csv_header_check: input_checks_sql.HEADER_VERDICTS,
    measurements.multivar_csv_load: measurements_sql.MEASUREMENTS,
    measurements.multivar_csv_statistics: measurements_sql.PREDICTOR_STATISTICS,
    measurements.multivar_csv_fit: measurements_sql.FILE_PLANES,
    monthly_fits.study_fit_incremental: monthly_fits_sql.LINES_AFTER_ALL_LOADS,
    observations.column_summary: observations_sql.COLUMN_SUMMARY,
    observations.study_summary: observations_sql.STUDY_SUMMARY,
    observations.column_dot_products: observations_sql.DOT_PRODUCTS,
    observations.study_correlation_angles: observations_sql.CORRELATION_ANGLES,
    observations.column_rescale: observations_sql.RESCALED_COLUMN,
    observations.study_standardize: observations_sql.STANDARDIZED_BY_STUDY,
    observations.column_arithmetic: observations_sql.COLUMN_ARITHMETIC,
    observations.series_zip: observations_sql.ZIPPED_SERIES,
    pairs.pair_text_labelled_points: pairs_sql.LABELLED_POINTS,
    pairs.pair_closed_form_report: pairs_sql.CLOSED_FORM_REPORT,
    pairs.pair_descent_unit_scaled: pairs_sql.UNIT_DESCENT_FITS,
    pairs.pair_descent_predictions: pairs_sql.UNIT_DESCENT_PREDICTIONS,
    pairs.pair_descent_standardized: pairs_sql.STANDARDIZED_DESCENT_FITS,
    pairs.pair_descent_check: pairs_sql.UNIT_DESCENT_GAPS,
    pairs.pair_descent_converged: pairs_sql.CLOSED_FORM_FITS,
    pairs.pair_standardized_export: pairs_sql.STANDARDIZED_RESPONSES,
    pairs.pair_export_descent: pairs_sql.EXPORT_DESCENT_FITS,
    people.people_text_fields: people_sql.TEXT_FIELDS,
    people.people_text_load: people_sql.TEXT_PEOPLE,
    people.people_csv_load: people_sql.CSV_PEOPLE,
    people.people_json_load: people_sql.JSON_PEOPLE,
    people.people_json_schema: people_sql.JSON_FIELDS,
    people.people_over_fifty: people_sql.OVER_FIFTY,
    people.people_count_by_age: people_sql.COUNT_BY_AGE,
    people.people_sources_merge: people_sql.MERGED_PEOPLE,
    point_descents.point_descent_with_intercept: point_descents_sql.MODEL_WITH_INTERCEPT,
    point_descents.point_descent_predictions: point_descents_sql.PREDICTIONS,
    point_descents.point_descent_save_load: point_descents_sql.MODEL_WITHOUT_INTERCEPT,
    point_descents.point_descent_rescaled: point_descents_sql.RESCALED_COEFFICIENTS,
    point_descents.point_step_size_search: point_descents_sql.STEP_SIZE_OUTCOMES,
    point_descents.point_descent_resumable: point_descents_sql.LOSS_CURVE,
    points.point_text_load: points_sql.LABELLED_POINTS,
    points.point_standardize: points_sql.STANDARDIZED_POINTS,
    points.point_feature_screening: points_sql.FEATURE_SCREENING,
    purchases.purchase_datetime_sql: purchases_sql.DATETIME_BY_PURCHASE,
    purchases.purchase_datetime_column: purchases_sql.DATETIME_BY_CUSTOMER,
    purchases.customer_spend_summary: purchases_sql.CUSTOMER_SPENDING,
    reports.regression_reports_run: reports_sql.REGRESSION_REPORT_ROW_COUNTS,
    reports.record_reports_run: reports_sql.RECORD_REPORT_ROW_COUNTS,
    students.student_tsv_load: students_sql.STUDENTS,
    students.student_department_ages: students_sql.DEPARTMENT_AGES,
    study_errors.study_residuals: study_errors_sql.PLANE_RESIDUALS,
    study_errors.study_largest_residuals: study_errors_sql.LARGEST_RESIDUALS,
    study_errors.candidate_line_errors: study_errors_sql.CANDIDATE_ERRORS,
    study_errors.study_holdout_errors: study_errors_sql.HOLDOUT_ERRORS,
    study_errors.study_outlier_refit: study_errors_sql.PLANES_WITHOUT_OUTLIERS,
    study_fits.study_fit_one: study_fits_sql.STUDY_LINES,
    study_fits.study_fit_two: study_fits_sql.STUDY_PLANES,
    study_fits.study_fit_three: study_fits_sql.THREE_PREDICTOR_MODELS,
    study_fits.study_nested_fits: study_fits_sql.NESTED_ERRORS,
    study_fits.within_study_fit: study_fits_sql.OVERALL_AND_WITHIN_MODELS,
    study_fits.study_descent_fits: study_fits_sql.DESCENT_MODELS,
    study_fits.descent_scaling_comparison: study_fits_sql.SCALING_OUTCOMES,
    supplied_models.model_unscale: supplied_models_sql.RAW_UNIT_MODELS,
    supplied_models.model_score: supplied_models_sql.PREDICTIONS,
    supplied_models.model_errors: supplied_models_sql.MODEL_ERRORS,
    supplied_models.model_refit_gains: supplied_models_sql.REFIT_GAINS,
    users.user_records_conform: users_sql.MISSING_FIELDS,
    users.user_name_lengths: users_sql.NAME_LENGTHS,
    users.user_spend_fit: users_sql.SPENDING_MODELS,
    vector_cells.vector_arithmetic: vector_cells_sql.VECTOR_ARITHMETIC,
    vector_cells.vector_summary: vector_cells_sql.VECTOR_SUMMARY,
    vector_cells.vector_rescale: vector_cells_sql.RESCALED_VECTORS,
    vector_cells.vector_pair_angle: vector_cells_sql.PAIR_ANGLES,
    vector_cells.vector_pair_fit: vector_cells_sql.PAIR_LINE_FITS,
    vector_cells.embedding_correlations: vector_cells_sql.EMBEDDING_CORRELATIONS,
    ingest.stream_multivar_ingest: ingest_sql.INGESTED_TOTALS,
    ingest.stream_purchase_upsert: ingest_sql.STORED_PURCHASES,
    ingest.model_store_upsert: ingest_sql.STORED_MODELS,
    monitoring.stream_action_counts: monitoring_sql.HOURLY_ACTION_COUNTS,
    monitoring.stream_daily_correlation: monitoring_sql.DAILY_CORRELATIONS,
    monitoring.stream_model_errors: monitoring_sql.WEEKLY_MODEL_ERRORS,
    training.stream_study_fit: training_sql.PLANES_OF_DISTINCT_OBSERVATIONS,
}
