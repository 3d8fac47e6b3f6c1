"""Validation of raw inputs for required columns and row completeness."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.functions.text import NA_TOKENS, missing_sql, join_names
from playtally.operators.cleaning import drop_incomplete_rows
from playtally.operators.csv_records import field_indices, field_value_sql
from playtally.operators.inbox import filter_csv_files
from playtally.schemas import DATASETS, Dataset
from playtally.scratch import scratch_scope
from playtally.sources.csv import read_raw, write_csv
from playtally.sources.inbox import Inbox

log = logging.getLogger(__name__)


def run_validation(
    spark: SparkSession,
    input_paths: Mapping[Dataset, str],
    output_dir: str,
    na_tokens: Collection[str] = NA_TOKENS,
) -> None:
    """Write the complete rows of each given dataset as CSV to `<output_dir>/<dataset>`, overwriting earlier output.

    Plays are processed first, then songs, then users. A missing column raises `ColumnError`, and later datasets
    are not written. The default `na_tokens` include `NA`, which is also Namibia's country code; override them
    to keep Namibian users.
    """
    for dataset in DATASETS:
        if dataset in input_paths:
            output_path = storage.join(output_dir, dataset.name)
            with scratch_scope(spark):
                raw = read_raw(spark, input_paths[dataset], dataset)
                write_csv(drop_incomplete_rows(raw, dataset, na_tokens), output_path)
            log.info("Validated %s into %s", input_paths[dataset], output_path)


def build_inbox_report(inbox: Inbox) -> DataFrame:
    """Report the missing required columns and record counts for each CSV file under `raw/<dataset>/`.

    `records_kept` counts the complete records; it is null for a file with a missing column. All three
    datasets are validated in one pass, and an invalid file does not affect the others.
    """
    dataset = F.regexp_extract("object_key", "^raw/([^/]+)/", 1)
    required_columns = F.create_map(
        *[F.lit(item) for ds in DATASETS for item in (ds.name, ds.columns)]
    )[dataset]
    files = filter_csv_files(inbox.listing()).filter(required_columns.isNotNull())
    parsed = inbox.parse(files)

    is_incomplete = F.expr(
        f"exists(places, place -> {missing_sql(field_value_sql('place'))})"
    )
    record_counts = (
        parsed.data(field_indices(required_columns, "names").alias("places"))
        .groupBy("object_key")
        .agg(
            F.count("*").alias("records_read"),
            F.count_if(~is_incomplete).alias("records_kept"),
        )
    )

    missing_columns = F.array_except(required_columns, F.coalesce("names", F.array()))
    return (
        files.join(parsed.headers(), "object_key", "left")
        .join(record_counts, "object_key", "left")
        .fillna(0, ["records_read", "records_kept"])
        .select(
            "object_key",
            dataset.alias("dataset"),
            join_names(missing_columns).alias("missing"),
            "records_read",
            F.when(F.size(missing_columns) == 0, F.col("records_kept")).alias(
                "records_kept"
            ),
        )
    )
