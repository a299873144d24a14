"""Streaming ingestion of downloaded rows into the store, and of landed files into a raw table."""

from datetime import date

from pyspark.sql import DataFrame

from barlab.functions.formulas import with_columns, aggregate_by
from barlab.operators import landed
from barlab.operators.audit import get_rejects_with_payload
from barlab.operators.changes import detect_changes
from barlab.operators.joins import skew_aware_join
from barlab.operators.validation import conform, kept, validate
from barlab.plans.load import first_outcomes
from barlab.runtime import cached, run_concurrently
from barlab.sources import schemas
from barlab.sources.store import YEAR_PARTITIONING, Store, build_pruning_filter
from barlab.sources.table import Table
from barlab.streaming.job import StreamJob


class StoreIngest(StreamJob):
    """Maintains a store equivalent to a single standard load of all rows received so far.

    A late row can change an adjacent row's price jump check, and a retracted bar can be replaced by
    one from another download, so ``validated_rows`` retains every row with its validation outcome.
    Each batch revalidates only the downloads it adds rows to, and reselects only the bars whose
    outcomes changed. The store must start empty and have no other writer.
    """

    def __init__(self, store: Store, listings: DataFrame, as_of: date | None = None):
        super().__init__(store.spark, store.location)
        self.listings, self.as_of = listings, as_of
        self.bars, self.audit = self.maintain(store.bars), self.maintain(store.audit)
        if any(
            table.version() and table.position() is None
            for table in (self.bars, self.audit)
        ):
            raise ValueError(
                f"The store at {store.location} has rows that a stream would withdraw"
            )
        row_key = ("download_id", "row_no")
        self.validated = self.own_table(
            "validated_rows", schemas.VALIDATED_ROWS, row_key, YEAR_PARTITIONING
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return conform(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(self._known_rows(batch_df)) as existing_df:
            combined_df = existing_df.selectExpr(*batch_df.columns).unionByName(
                batch_df
            )
            outcomes_df = validate(combined_df, self.as_of, self.listings)
            self.validated.commit(
                detect_changes(outcomes_df, existing_df, self.validated.key), batch_id
            )
        self._update_store()

    def _known_rows(self, batch_df: DataFrame) -> DataFrame:
        """Read the previously ingested rows for the batch's download IDs."""
        candidates_df = self.validated.read(
            build_id_range_filter(batch_df) if self.validated.version() else "false"
        )
        return skew_aware_join(
            candidates_df,
            batch_df.select("download_id").distinct(),
            ["download_id"],
            "left_semi",
        )

    def _update_store(self) -> None:
        """Propagate pending changes from ``validated_rows`` to the bars and audit tables."""
        version = self.validated.version()
        bars = self.bars.pinned()
        audit = self.audit.pinned()
        synced_version = min(table.position() or 0 for table in (bars, audit))
        changed_keys_df = self.validated.changes_since(synced_version).select(
            *schemas.BAR_KEY
        )
        pruning_filter = (
            build_pruning_filter(changed_keys_df) if synced_version else "true"
        )

        def read_affected_rows(table: Table) -> DataFrame:
            df = table.read(pruning_filter)
            return (
                skew_aware_join(
                    df, changed_keys_df.distinct(), schemas.BAR_KEY, "left_semi"
                )
                if synced_version
                else df
            )

        def sync_table(table: Table, source_df: DataFrame) -> None:
            table.commit(
                detect_changes(
                    source_df, read_affected_rows(table), table.key, delete_others=True
                ),
                version,
            )

        with cached(first_outcomes(read_affected_rows(self.validated))) as outcomes_df:
            run_concurrently(
                self.spark,
                lambda: sync_table(bars, kept(outcomes_df)),
                lambda: sync_table(audit, get_rejects_with_payload(outcomes_df)),
            )


def build_id_range_filter(batch_df: DataFrame) -> str:
    """Build a filter of at most 66 ranges covering the batch's download IDs, for Parquet data skipping.

    IDs increase over time and are bucketed by the log2 of their distance from the maximum ID.
    A late download therefore gets its own range instead of one spanning every download since.
    """
    ids_df = batch_df.select(
        "download_id", batch_df.selectExpr("max(download_id)").scalar().alias("newest")
    )
    bucketed_df = with_columns(
        ids_df, magnitude="int(log2(double(newest) - download_id + 1))"
    )
    ranges = aggregate_by(
        bucketed_df, ["magnitude"], low="min(download_id)", high="max(download_id)"
    ).collect()
    return (
        " OR ".join(f"download_id BETWEEN {row.low} AND {row.high}" for row in ranges)
        or "false"
    )


class FileIngest(StreamJob):
    """Parses landed files, appending typed rows to ``rows`` and unparseable records to ``quarantine``."""

    def __init__(self, location: str, listings: DataFrame, as_of: date | None = None):
        super().__init__(listings.sparkSession, location)
        self.listings, self.as_of = listings, as_of
        line_key = ("file_id", "line_no")
        self.rows = self.own_table("raw_rows", schemas.FILE_ROWS, line_key)
        self.quarantine = self.own_table(
            "quarantine", schemas.FILE_QUARANTINE, line_key
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = landed.parse_files(batch_df, self.listings, self.as_of)
        run_concurrently(
            self.spark,
            lambda: self.rows.append(landed.filter_loadable_rows(parsed_df), batch_id),
            lambda: self.quarantine.append(
                landed.get_quarantine_records(parsed_df), batch_id
            ),
        )
