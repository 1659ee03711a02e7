"""Incrementally scan all file versions for credentials, processing each distinct blob only once per rule.

Blobs are content-addressed by SHA-256. A ledger records the rule versions applied to each blob and their findings, so
later runs scan only new blobs, and rescan existing ones only with new or changed rules. The ledger stores offsets,
never the secret values.
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.filesystem import FileSystem
from isotherm.llm.columns import null_to_empty
from isotherm.llm.spans import find_matches
from isotherm.operators.joins import lookup_join
from isotherm.workspace import shared_table

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"


class SecretRule(NamedTuple):
    """Flags the leftmost non-overlapping matches of ``pattern`` that also contain a match of ``confirm``."""

    kind: str
    pattern: str
    confirm: str = ""

    @property
    def version(self) -> str:
        """Hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(self).encode()).hexdigest()[:16]


# Generic credentials: values assigned to sensitive names, access key IDs and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        confirm=r"""^[^:=]*+[:=]\x20*+["']?+.{8}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[^-]++|-(?!----))*+(?:-----END [A-Z ]{0,16}PRIVATE KEY-----)?",
    ),
    SecretRule(
        "service_token",
        r"(?=[gxsrA])\b(?:gh[pousr]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*", confirm="[0-9]"),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)"),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """Scan history stored in ``ledger_dir`` as an append-only Parquet table, with one row per scanned blob and run.

    Rows are self-contained and duplicates are harmless, so interrupted or concurrent runs need no recovery.
    """

    def __init__(
        self, spark: SparkSession, ledger_dir: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark, self._folder = spark, ledger_dir
        self._rules = {rule.version: rule for rule in rules}
        FileSystem(spark, ledger_dir).make_folder(ledger_dir)

    def entries(self) -> DataFrame:
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(
        self,
        file_versions: DataFrame,
        key_cols: Sequence[str] = ("doc_id",),
        content_col: str = "text",
    ) -> DataFrame:
        """Scan ``file_versions`` incrementally, update the ledger, and return the rows with a ``secrets`` column.

        ``key_cols`` identify the content's location, such as a path and revision. ``secrets`` holds spans (``start``,
        ``end``, ``kind``) sorted by start offset, then rule order, and replaces any existing column of that name.
        Content is scanned in full, with null treated as empty. Rows with null or duplicate keys each get the findings
        for their own content. Empty input produces empty output.
        """
        content_hash = F.unhex(F.sha2(null_to_empty(content_col), 256)).alias("blob")
        self._record(
            file_versions.select(
                content_hash,
                F.xxhash64(*key_cols).alias("place"),
                null_to_empty(content_col).alias("content"),
            )
        )

        hashed = file_versions.select(F.struct("*").alias("version"), content_hash)
        with_findings = lookup_join(hashed, self._findings(), ["blob"], "left")
        secrets = F.from_json(F.coalesce("spans", F.lit("[]")), _SPANS_SCHEMA)
        return with_findings.select(
            F.col("version").withField("secrets", secrets).alias("row")
        ).select("row.*")

    def _record(self, contents: DataFrame) -> None:
        """Scan one copy of each blob with its pending rules and append the results to the ledger."""
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        blobs = (
            contents.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(applied_rules, "blob", "left")
        )
        pending_rules = F.array_except(
            F.lit(list(self._rules)), F.coalesce("seen", F.array())
        )
        pending_blobs = blobs.select(
            "blob", "place", pending_rules.alias("rules")
        ).filter(F.size("rules") > 0)
        # Materialize for accurate size statistics, so Spark broadcasts a small increment instead of shuffling contents.
        with shared_table(pending_blobs) as materialized:
            findings = F.flatten(
                F.array_compact(
                    F.array(*map(_findings_if_pending, self._rules.values()))
                )
            )
            entries = contents.join(materialized, ["blob", "place"]).select(
                "blob", "rules", findings.alias("findings")
            )
            entries.write.mode("append").parquet(self._folder)

    def _findings(self) -> DataFrame:
        """Return the current rules' ``spans`` per ``blob``, serialized as JSON so the join can measure their size."""
        rank = F.array_position(F.lit(list(self._rules)), F.col("rule")).cast("int")
        kind = F.element_at(F.lit([rule.kind for rule in self._rules.values()]), rank)
        current_findings = (
            self.entries().select("blob", F.inline("findings")).filter(rank > 0)
        )
        spans = F.sort_array(
            F.collect_set(
                F.struct("start", rank.alias("rank"), "end", kind.alias("kind"))
            )
        )
        return current_findings.groupBy("blob").agg(F.to_json(spans).alias("spans"))


def _findings_if_pending(rule: SecretRule) -> Column:
    def to_finding(match: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            match.start.alias("start"),
            match.end.alias("end"),
        )

    confirmed = F.filter(
        find_matches(F.col("content"), rule.pattern),
        lambda match: match.value.rlike(rule.confirm),
    )
    return F.when(
        F.array_contains("rules", rule.version), F.transform(confirmed, to_finding)
    )
