"""Stage transactions for late-arriving customers and replay them once the customer arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike, parse_batch_date
from ledgerlift.operators.enrich import enrich
from ledgerlift.operators.extract import extract_customers, extract_transactions
from ledgerlift.operators.feeds import is_delete, last_changes
from ledgerlift.operators.skew import anti_join
from ledgerlift.plans.batch_load import TARGET_TABLE
from ledgerlift.schemas import LONG, PROCESSED, TRANSACTION_SCHEMA, build_schema
from ledgerlift.sources.files import (
    ACCOUNTS,
    CUSTOMER_CHANGES,
    PAYMENTS_WITH_ID,
    read_tables,
)
from ledgerlift.sources.scratch import ScratchCopy, resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable


class PendingTransactionStore:
    """Tracks pending and released transactions and appends released rows to a target table.

    The target is the table at `target_uri`, defaulting to the batch load's table in `work_dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        batch_date: DateLike | None = None,
        target_uri: str | None = None,
    ):
        self.batch_date = parse_batch_date(batch_date)
        self.held = ParquetTable(
            spark, join(work_dir, "held_transactions"), TRANSACTION_SCHEMA
        )
        schema = build_schema(PROCESSED, transaction_id=LONG)
        self.released = ParquetTable(
            spark, join(work_dir, "released_transactions"), schema
        )
        self.target = ParquetTable(
            spark, target_uri or join(work_dir, TARGET_TABLE), PROCESSED
        )

    def hold(self, transactions: DataFrame, customers: DataFrame) -> None:
        """Stage batch rows with an unmatched, non-null `customer_id`, skipping any staged before.

        A row stays pending until it is released, regardless of later batches or customer tables.
        """
        batch = extract_transactions(transactions, self.batch_date)
        unmatched = anti_join(
            batch.filter("customer_id IS NOT NULL"), customers, "customer_id"
        )
        released = self.released.read(
            self.released.partitions() - {self._next_replay()}
        )
        already_staged = self.held.read().union(
            released.select(TRANSACTION_SCHEMA.names)
        )
        self.held.write(
            unmatched.select(TRANSACTION_SCHEMA.names).exceptAll(already_staged)
        )

    def replay(self, changes: DataFrame) -> None:
        """Move pending rows to the target for customers that the change feed now shows as active.

        If a replay fails before rewriting the pending table, the retry uses the same load name
        and overwrites the rows from the failed attempt.
        """
        pending = self.held.read()
        load_name = self._next_replay()
        with ScratchCopy(
            extract_customers(last_changes(changes).filter(~is_delete()))
        ) as active_customers:
            released = enrich(
                pending,
                active_customers.rows,
                batch_date=date.min,
                keep=["transaction_id"],
            )
            self.released.append_once(released, load_name)
            self.target.append_once(self.released.read([load_name]), load_name)
            self.held.rewrite_all(
                anti_join(pending, active_customers.rows, "customer_id")
            )

    def _next_replay(self) -> str:
        return f"replay-{self.held.rewrite_count() + 1}"


def late_customer_replay(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
    target_uri: str | None = None,
) -> DataFrame:
    """Stage and replay transactions of unknown customers and return them with a `released` flag."""
    store = PendingTransactionStore(
        spark, resolve_work_dir(spark, work_dir), batch_date, target_uri
    )
    store.hold(*read_tables(spark, source_dir, PAYMENTS_WITH_ID, ACCOUNTS))
    store.replay(CUSTOMER_CHANGES.read(spark, source_dir))
    released = store.released.read().withColumn("released", lit(True))
    pending = store.held.read().withColumn("released", lit(False))
    return released.unionByName(pending, allowMissingColumns=True).select(
        *TRANSACTION_SCHEMA.names, "released", "customer_name"
    )
