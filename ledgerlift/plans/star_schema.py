"""A fact table and a customer dimension joined on stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike, parse_batch_date
from ledgerlift.operators.extract import extract_transactions
from ledgerlift.operators.quality import require_count
from ledgerlift.operators.ranking import with_descending_rank
from ledgerlift.operators.skew import join_dimension
from ledgerlift.plans.bookmarked import IncrementalSource
from ledgerlift.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from ledgerlift.sources.files import CUSTOMERS, TRANSACTIONS
from ledgerlift.sources.scratch import ScratchCopy, resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

CUSTOMER_DIMENSION_SCHEMA = build_schema(
    customer_id=STRING,
    customer_key=LONG,
    customer_name=STRING,
    first_run=INT,
    placeholder=BOOLEAN,
)
FACT_SCHEMA = build_schema(
    transaction_id=LONG, customer_key=LONG, transaction_date=TIMESTAMP, amount=DOUBLE
)


class StarSchema:
    """Incrementally loads the customer dimension, then the transaction fact table.

    A late-arriving customer gets a placeholder dimension member, which is updated once the
    customer record arrives. Surrogate keys start at 1, have no gaps and never change.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, batch_date: DateLike | None = None
    ):
        self.batch_date = parse_batch_date(batch_date)
        self.members = ParquetTable(
            spark, join(work_dir, "customer_dimension"), CUSTOMER_DIMENSION_SCHEMA
        )
        self.facts = ParquetTable(
            spark, join(work_dir, "transaction_facts"), FACT_SCHEMA
        )
        self._arrivals = IncrementalSource(spark, join(work_dir, "fact_bookmarks"))

    def run(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        until: DateLike | None = None,
    ) -> None:
        """Load the rows that arrived since the last run, and before `until` if it is given."""
        names = customers.groupBy("customer_id").agg(
            F.max("customer_name").alias("customer_name")
        )
        customer_records = names.withColumn("placeholder", lit(False))

        def load_batch(new_transactions: DataFrame, run_number: int) -> None:
            batch = extract_transactions(new_transactions, self.batch_date)
            # Materialize the batch. Otherwise finding new ids, detecting hot keys and loading
            # facts would each scan the full source history.
            with ScratchCopy(batch.drop("loaded_at")) as scratch:
                self._update_members(scratch.rows, customer_records, run_number)
                self._add_facts(scratch.rows, f"run-{run_number}")

        if not self._arrivals.take(transactions, load_batch, until):
            next_run = self._arrivals.bookmark().run_number + 1
            self._update_members(
                transactions.filter("false"), customer_records, next_run
            )

    def members_with_fact_rows(self) -> DataFrame:
        """Return the dimension with the number of fact rows that reference each key."""
        counts = (
            self.facts.read().groupBy("customer_key").agg(count("*").alias("fact_rows"))
        )
        with_counts = (
            self.members.read()
            .join(counts, "customer_key", "left")
            .fillna(0, "fact_rows")
        )
        return with_counts.select(*CUSTOMER_DIMENSION_SCHEMA.names, "fact_rows")

    def _update_members(
        self, batch: DataFrame, customer_records: DataFrame, run_number: int
    ) -> None:
        """Upsert the dimension, joining it once to find both new ids and resolved placeholders."""
        incoming = customer_records.join(
            batch.select("customer_id").distinct(), "customer_id", "full"
        )
        incoming = incoming.filter("customer_id IS NOT NULL").fillna(
            True, "placeholder"
        )
        existing = self.members.read().select(
            "customer_id", col("placeholder").alias("waiting")
        )
        is_new = col("waiting").isNull()
        is_resolved = col("waiting") & ~col("placeholder")
        changes = incoming.join(existing, "customer_id", "left").filter(
            is_new | is_resolved
        )
        with ScratchCopy(
            changes, new=count_if(is_new), awaited=count_if(is_resolved)
        ) as scratch:
            if scratch.metrics["awaited"]:
                self._fill_in_placeholders(
                    scratch.rows.filter(is_resolved).drop("waiting")
                )
            new_members = scratch.rows.filter(is_new).drop("waiting")
            self._add_members(new_members, scratch.metrics["new"], run_number)

    def _fill_in_placeholders(self, late_records: DataFrame) -> None:
        members = self.members.read()
        placeholders = members.filter("placeholder").drop(
            "customer_name", "placeholder"
        )
        unchanged = members.join(
            late_records.select("customer_id"), "customer_id", "left_anti"
        )
        self.members.rewrite_all(
            unchanged.unionByName(placeholders.join(late_records, "customer_id"))
        )

    def _add_members(
        self, new_members: DataFrame, row_count: int, run_number: int
    ) -> None:
        last_key = self.members.count()
        surrogate_key = last_key + 1 + col("ranked_rows") - col("rank")
        keyed_members = with_descending_rank(
            new_members, "customer_id", row_count
        ).withColumns({"customer_key": surrogate_key, "first_run": lit(run_number)})
        self.members.append_once(keyed_members, f"keys-after-{last_key}")

    def _add_facts(self, batch: DataFrame, load_id: str) -> None:
        dimension_keys = self.members.read().select("customer_id", "customer_key")
        self.facts.append_once(
            join_dimension(batch, dimension_keys, "customer_id", "left"), load_id
        )
        fact_keys = (
            self.facts.read([load_id]).select("customer_key").dropna().distinct()
        )
        orphan_keys = fact_keys.join(dimension_keys, "customer_key", "left_anti")
        require_count(
            orphan_keys.count(), 0, "keys of facts that are not in the dimension"
        )


def star_schema_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
    until: str | None = None,
) -> DataFrame:
    """Load new customers and transactions, and return the dimension with fact row counts."""
    star = StarSchema(spark, resolve_work_dir(spark, work_dir), batch_date)
    customers = CUSTOMERS.only("customer_id", "customer_name").read(spark, source_dir)
    star.run(TRANSACTIONS.read(spark, source_dir), customers, until)
    return star.members_with_fact_rows()
