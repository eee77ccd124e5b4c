"""Stage numbered log lines and replay quarantined lines once the producer sends corrections."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.operators.joins import lookup
from playmart.operators.ranking import first_row
from playmart.sinks import Folder, LoadMode
from playmart.sinks.upkeep import delete_rows
from playmart.staging.load import stage_into_tables
from playmart.staging.records import RecordFormat, parse_records

LINE_KEY = ["file_path", "line_no"]

_FIRST_LOAD = {"origin": "staged"}
_REPLAYED = {"origin": "replayed"}


class CorrectableStaging:
    """A staging table and its quarantine, both keyed by (file_path, line_no).

    Corrected lines are stored in a separate partition with the correction's ``sent_date``, so a replay never
    scans lines that were valid in the initial load.
    """

    def __init__(self, spark: SparkSession, parent: str, layout: RecordFormat):
        self.layout = layout
        table = replace(
            layout.table,
            columns={
                "file_path": "string",
                "line_no": "bigint",
                **layout.table.columns,
            },
        )
        self.staged = Folder(
            spark,
            parent,
            table.with_columns(sent_date="date").partitioned(origin="string"),
        )
        self.quarantine = Folder(
            spark, parent, layout.table.rejects().with_columns(line_no="bigint")
        )

    def load(self, lines_df: DataFrame) -> None:
        """Append each (file_path, line_no, line) row to the staging table or the quarantine."""
        uncorrected_df = lines_df.withColumn("sent_date", lit(None).cast("date"))
        stage_into_tables(
            uncorrected_df,
            self.layout,
            self.staged,
            self.quarantine,
            LoadMode.APPEND,
            _FIRST_LOAD,
        )

    def replay(self, corrections_df: DataFrame) -> list[str]:
        """Stage the earliest valid (file_path, line_no, line, sent_date) correction for each quarantined line.

        Corrections for other lines are ignored. Lines are appended to staging before being deleted from quarantine.
        Both steps are idempotent, so a replay can be interrupted or rerun. Returns the result of ``delete_rows`` for
        the caller to handle.
        """
        pending_df = (
            self.quarantine.read()
            .join(self._replayed(), LINE_KEY, "left_anti")
            .select(*LINE_KEY)
        )
        matched_df = lookup(
            corrections_df, pending_df, LINE_KEY, "left_semi"
        ).withColumn("text", col("line"))
        valid_df = parse_records(matched_df, self.layout).filter("reason IS NULL")
        if not valid_df.isEmpty():
            self.staged.load(
                first_row(valid_df, LINE_KEY, ["sent_date", "text"]),
                LoadMode.APPEND,
                partition=_REPLAYED,
            )
        return delete_rows(self.quarantine, self._replayed())

    def _replayed(self) -> DataFrame:
        return self.staged.read_partitions([_REPLAYED]).select(*LINE_KEY)
