"""Incremental secret scanning across all file versions, backed by a ledger of completed scans.

A text is identified by its SHA-256 (the blob) and a rule by a digest of its definition (the rule
version). Only pairs missing from the ledger are scanned, so a blob is scanned once however many
paths and revisions contain it, and only changed rules are rerun. No Python runs on the executors.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgerlift.llm.frames import skew_aware_join, replace_spans, require_positive
from ledgerlift.operators.skew import join_dimension
from ledgerlift.schemas import BINARY, LONG, STRING, build_schema
from ledgerlift.sources.scratch import ScratchCopy, materialize, resolve_work_dir
from ledgerlift.sources.sinks import ParquetFolder


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose capture `group` is the secret and must end with the match.

    Matches are leftmost and do not overlap. Secrets shorter than `min_chars` are dropped.
    A finding spans the secret, or `span_group` if set, which must also end with the match.
    Group 0 is the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    span_group: int | None = None

    @property
    def version(self) -> str:
        definition = [value for value in astuple(self) if value is not None]
        return hashlib.sha256(json.dumps(definition).encode()).hexdigest()[:16]


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]{40,})(?=-----END)",
        group=1,
    ),
    SecretRule(
        "url_password", r"://[^\s/:@]+:([^\s/:@\[\]]+)(?=@)", group=1, min_chars=6
    ),
)

# A scan and its findings share a row, so a partial write cannot record one without the other.
_SCAN_ENTRY_SCHEMA = build_schema(
    blob=BINARY,
    scanned=ArrayType(STRING),
    findings=ArrayType(build_schema(rule=STRING, start=LONG, end=LONG)),
)


class SecretLedger:
    """An append-only record of scanned blobs, the rule versions applied and the spans found.

    Stores only digests and offsets, never secrets. `uri` defaults to a new shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str | None = None,
        rules: Sequence[SecretRule] = SECRET_RULES,
    ):
        require_positive(rules=len(rules))
        self.rules = tuple(rules)
        self._versions = lit([rule.version for rule in rules])
        self._entries = ParquetFolder(
            spark, resolve_work_dir(spark, uri), _SCAN_ENTRY_SCHEMA
        )

    def update(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        `keys` are the columns that identify a row, such as path and revision. They are used to
        pick one representative row to scan for each new blob.
        """
        hashed_df = docs.select(
            _content_hash().alias("blob"), xxhash64(*keys).alias("place"), "text"
        )
        join_key = struct("blob", "place").alias("holder")
        history_df = self._entries.read().groupBy("blob")
        history_df = history_df.agg(flatten(collect_set("scanned")).alias("seen"))
        pending_versions = array_except(self._versions, coalesce("seen", array()))
        pending_df = (
            hashed_df.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(history_df, "blob", "left")
            .select(join_key, pending_versions.alias("scanned"))
            .filter(size("scanned") > 0)
        )
        with ScratchCopy(pending_df, pairs=F.sum(size("scanned"))) as staged:
            if staged.metrics["pairs"]:
                texts_df = join_dimension(
                    hashed_df.select(join_key, "text"), staged.rows, "holder"
                )
                scans_df = staged.rows.select("holder.blob", "scanned")
                self._entries.write(scans_df.join(self._scan(texts_df), "blob", "left"))
            return staged.metrics["pairs"] or 0

    def findings(self) -> DataFrame:
        """Return the `secrets` of each `blob` under the current rules, sorted by start, then rule.

        Blobs without findings are omitted.
        """
        findings_df = self._entries.read().select("blob", inline("findings"))
        ranked_df = findings_df.withColumn(
            "rank", array_position(self._versions, col("rule"))
        )
        kinds = lit([rule.kind for rule in self.rules])
        secrets = transform(
            sort_array(collect_set(struct("start", "rank", "end"))),
            lambda span: struct(
                kinds[span["rank"] - 1].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return materialize(
            ranked_df.filter("rank > 0").groupBy("blob").agg(secrets.alias("secrets"))
        )

    def _scan(self, texts_df: DataFrame) -> DataFrame:
        """Apply the pending rules and return the findings for each blob.

        Spark does not expose match offsets, so they are a running sum of gap and match lengths.
        """
        match_window = Window.partitionBy("blob", "rule").orderBy("number")
        return (
            texts_df.select("holder.blob", inline(array(*map(_match_rule, self.rules))))
            .select("blob", "rule", posexplode("steps").alias("number", "step"))
            .select("blob", "rule", "number", "step.*")
            .distinct()
            .withColumn("end", F.sum("advance").over(match_window))
            .withColumn("start", col("end") - col("span_chars"))
            .filter(col("start").isNotNull())
            .groupBy("blob")
            .agg(collect_list(struct("rule", "start", "end")).alias("findings"))
        )


def scan_secrets(
    docs: DataFrame,
    ledger: SecretLedger | None = None,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keys`, its `blob` and the `secrets` found in its `text`.

    Each secret has a `kind`, `start` and exclusive `end`, with offsets in code points. Null text
    is treated as the empty blob and has no secrets. Keys may be null or duplicated; every row gets
    its own result. Other columns are ignored.
    """
    ledger = ledger or SecretLedger(docs.sparkSession)
    ledger.update(docs, keys)
    hashed_df = materialize(
        docs.select(struct(*keys).alias("place"), _content_hash().alias("blob"))
    )
    return join_dimension(hashed_df, ledger.findings(), "blob", "left").select(
        "place.*", "blob", coalesce("secrets", array()).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    ledger: SecretLedger | None = None,
    keys: Sequence[str] = ("doc_id",),
    filler: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets in `text` with `filler`, preserving all rows and columns of `docs`.

    Overlapping secrets are replaced once. Null texts and texts without secrets are unchanged.
    """
    ledger = ledger or SecretLedger(docs.sparkSession)
    ledger.update(docs, keys)
    redacted = replace_spans(col("row.text"), col("secrets"), filler)
    joined_df = skew_aware_join(docs, _content_hash(), ledger.findings())
    return joined_df.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _content_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _match_rule(rule: SecretRule) -> Column:
    """Build a struct of the rule version and, if the rule is pending, one step per match.

    Each step holds the distance from the previous match's end to this one's, and the span length.
    """

    def group_lengths(group: int) -> Column:
        return transform(regexp_extract_all("text", lit(rule.pattern), group), length)

    gaps = transform(split("text", rule.pattern), length)
    length_cols = [
        gaps.alias("gap"),
        group_lengths(0).alias("match"),
        group_lengths(rule.group).alias("secret"),
    ]
    span_field = "secret" if rule.span_group is None else "span"
    if rule.span_group is not None:
        length_cols.append(group_lengths(rule.span_group).alias(span_field))
    steps = transform(
        arrays_zip(*length_cols),
        lambda lengths: struct(
            (lengths["gap"] + lengths["match"]).alias("advance"),
            when(lengths["secret"] >= rule.min_chars, lengths[span_field]).alias(
                "span_chars"
            ),
        ),
    )
    should_scan = array_contains("scanned", rule.version) & col("text").rlike(
        rule.pattern
    )
    return struct(
        lit(rule.version).alias("rule"), when(should_scan, steps).alias("steps")
    )
