"""Incrementally scan all document versions for credentials, once per distinct text and rule.

Texts are content-addressed by SHA-256, and a rule's version is a digest of its definition. A ledger
stores the findings, often empty, for every (blob, rule version) pair scanned so far. A run scans
only the missing pairs, so a new snapshot scans only its new texts, a changed rule needs one pass of
that rule, and duplicates share one scan. Findings are joined back to every row with that content.

The ledger stores positions, never the secrets. No Python runs on the executors.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.names import quote
from lakeferry.llm.common import spans
from lakeferry.llm.common.documents import address, redact_documents
from lakeferry.runtime import files
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize

LEDGER_SCHEMA = (
    "blob binary, rule_version string, found array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost non-overlapping ``regex`` matches with a long enough ``group``."""

    kind: str
    regex: str
    group: int = 0
    least_length: int = 0

    @property
    def version(self) -> str:
        """Digest of the fields that affect matching, which excludes ``kind``."""
        definition = json.dumps([self.regex, self.group, self.least_length])
        return hashlib.sha256(definition.encode()).hexdigest()[:16]

    def find(self, text: Column) -> Column:
        """Return the ``start`` and ``end`` of each full match."""

        def is_long_enough(match: Column) -> Column:
            captured = F.regexp_extract(match["value"], self.regex, self.group)
            return F.length(captured) >= self.least_length

        matches = F.filter(spans.locate(text, self.regex), is_long_enough)
        return F.transform(
            matches, lambda match: match.dropFields("value", "before", "after")
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of PEM private keys, JSON web tokens, vendor tokens and URL credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "vendor_token",
        r"(?<![\w-])(?:gh[oprsu]_|glpat-|xox[abpr]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only log of scan results, stored as Parquet under ``path``, one folder per run.

    Null text is treated as empty and has no findings. Rows with null or duplicate keys are reported
    like any other. Concurrent scans of the same pair, or a retry of an interrupted run, leave
    duplicate ledger entries, which don't affect the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules or len({rule.version for rule in rules}) < len(rules):
            raise ValueError("a scan needs at least one rule, and no rule twice")
        self.spark = spark
        self.path = path
        self.rules = tuple(rules)

    def entries(self) -> DataFrame:
        """Return one row per scanned ``blob`` and ``rule_version``, with matches in ``found``."""
        if files.exists(self.spark, self.path):
            reader = self.spark.read.schema(LEDGER_SCHEMA)
            return reader.parquet(self.path, recursiveFileLookup=True)
        return self.spark.range(0).to(StructType.fromDDL(LEDGER_SCHEMA)).limit(0)

    def scan(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return each row's ``keys`` and sorted ``spans``.

        ``keys`` are the columns that locate a ``text``, such as repository, commit and path.
        """
        blob_refs = self._record(documents, keys)
        joined = Lookup(self._findings(), ["blob"]).join(blob_refs, "left")
        return joined.select("place.*", F.coalesce("spans", F.array()).alias("spans"))

    def redact(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return the input rows with each secret replaced by a placeholder.

        If an ``n_chars`` column exists, it is updated to the new length wherever the text changes.
        """
        self._record(documents, keys)
        return redact_documents(documents, self._findings())

    def _record(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Scan pending pairs at each blob's smallest key, and return every row's key and hash."""
        row_key = F.struct(*map(quote, keys)).alias("place")
        hashed_documents = documents.select(row_key, address().alias("blob"), "text")
        blob_refs = materialize(hashed_documents.drop("text"))
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        pending_versions = F.array_except(
            self._versions(), F.coalesce("seen", F.array())
        )
        pending_blobs = (
            blob_refs.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scanned, "blob", "left")
            .select("place", "blob", pending_versions.alias("due"))
            .filter(F.size("due") > 0)
        )
        # Materialize so Spark knows the size and avoids shuffling texts when few blobs are pending.
        to_scan = hashed_documents.join(materialize(pending_blobs), ["place", "blob"])
        results = F.array_compact(F.array(*map(_scan_if_pending, self.rules)))
        run_path = files.join(self.path, files.generate_timestamped_name())
        to_scan.select("blob", F.inline(results)).write.parquet(run_path)
        return blob_refs

    def _findings(self) -> DataFrame:
        """Return the spans matched by the current rules, omitting blobs with no matches."""
        rank = F.array_position(self._versions(), F.col("rule_version")).cast("int") - 1
        kind = F.lit([rule.kind for rule in self.rules])[rank]
        rule_spans = F.transform("found", lambda match: spans.span(match, kind, rank))
        return (
            self.entries()
            .filter((rank >= 0) & (F.size("found") > 0))
            .groupBy("blob")
            .agg(F.sort_array(F.flatten(F.collect_set(rule_spans))).alias("spans"))
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])


def _scan_if_pending(rule: SecretRule) -> Column:
    matches = rule.find(F.col("text")).alias("found")
    result = F.struct(F.lit(rule.version).alias("rule_version"), matches)
    return F.when(F.array_contains("due", rule.version), result)
