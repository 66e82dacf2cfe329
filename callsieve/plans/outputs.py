"""Output paths of the batch pipeline, relative to its output directory."""

DETAIL_PATH = "silver/cdr_calls"
AGGREGATES_PATH = "silver/customer_aggregates"
DETAIL_CSV_PATH = "csv/cdr_calls"
AGGREGATES_CSV_PATH = "csv/customer_aggregates"
REPORT_PATH = "reports/data_quality_report.json"

# Written only when batches are validated before publishing.
BATCH_STATUS_PATH = "reports/batch_verdicts"
QUARANTINED_BATCHES_PATH = "quarantine/held_batches"
