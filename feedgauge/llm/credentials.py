"""Secret scanning that tells leaked credentials from examples by who holds them.

A value that many unrelated owners hold was copied from documentation. One that a single owner
holds, and that looks random, is probably live. Only built-in functions run, and only hashes of
the values leave the scan.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.documents import document_key, let, text_or_empty
from feedgauge.operators.lookup import lookup_join
from feedgauge.storage.workspace import stash


class Detector(NamedTuple):
    """Matches of ``pattern`` whose value, its ``group``, has at least ``min_length`` characters.

    A base detector's matches are always reported, the others' only if they turn out to be live.
    """

    kind: str
    pattern: str
    is_base: bool = False
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, is_base=True, group=2, min_length=6),
    Detector("access", r"AKIA[A-Z0-9]{16,}", is_base=True),
    Detector("hex", r"[0-9a-f]{24,}", is_base=True),
    Detector(
        "vendor", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}"
    ),
    Detector("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)@", group=1),
    Detector("private_key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]{64,})", group=1),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{5}|123456|password"
)
_MIN_DISTINCT_CHARACTERS = 8


def scan_secrets(
    docs: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    example_owners: int = 3,
    example_repositories: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Per row: ``doc_id`` and its ``findings``, by start and then in the detectors' order.

    A finding has ``kind``, the ``start`` and exclusive ``end`` of the whole match in code points,
    ``is_base``, ``value_hash``, the corpus-wide ``n_owners`` and ``n_repositories`` of its value,
    and a ``verdict``:

    - ``example``: held by ``example_owners`` owners, or by two in ``example_repositories``.
    - ``placeholder``: otherwise, if the value does not look random.
    - ``live``: otherwise, if one owner holds it, in however many repositories.
    - ``shared``: the rest, which a few owners hold.

    ``owner`` and ``repository`` name columns. Their nulls count as one more owner or repository.
    """
    scanned = stash(
        docs.select(
            document_key().alias("key"),
            docs[owner].alias("owner"),
            docs[repository].alias("repository"),
            text_or_empty().alias("text"),
        ).select(
            "key",
            "owner",
            "repository",
            F.concat(
                *(_extract_matches(*numbered) for numbered in enumerate(detectors))
            ).alias("matches"),
        )
    )
    matches = scanned.select("key", "owner", "repository", F.inline("matches"))
    verdict = f"""CASE
        WHEN n_owners >= {example_owners} THEN 'example'
        WHEN n_owners > 1 AND n_repositories >= {example_repositories} THEN 'example'
        WHEN NOT looks_random THEN 'placeholder'
        WHEN n_owners = 1 THEN 'live'
        ELSE 'shared' END"""
    described = (
        "kind",
        "end",
        "is_base",
        "value_hash",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    in_order = F.sort_array(F.collect_list(F.struct("start", "detector", *described)))
    findings = (
        lookup_join(
            _with_offsets(matches), _compute_ownership_counts(matches), ["value_hash"]
        )
        .withColumn("verdict", F.expr(verdict))
        .where("is_base OR verdict = 'live'")
        .groupBy("key")
        .agg(
            F.transform(in_order, lambda found: found.dropFields("detector")).alias(
                "findings"
            )
        )
    )
    return scanned.join(findings, "key", "left").selectExpr(
        "key.doc_id", "coalesce(findings, array()) AS findings"
    )


def _extract_matches(number: int, detector: Detector) -> Column:
    """A text's matches in order, each with the length of the ``gap`` since the one before."""

    def describe(pair: Column, ordinal: Column) -> Column:
        value = F.regexp_extract(pair.match, detector.pattern, detector.group)
        return F.struct(
            F.lit(number).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.is_base).alias("is_base"),
            ordinal.alias("ordinal"),
            F.length(pair.gap).alias("gap"),
            F.length(pair.match).alias("length"),
            F.when(F.length(value) >= detector.min_length, F.sha2(value, 256)).alias(
                "value_hash"
            ),
            _looks_random(value).alias("looks_random"),
        )

    def with_gaps(found: Column) -> Column:
        gaps = F.slice(F.split("text", detector.pattern), 1, F.size(found))
        return F.zip_with(
            found,
            F.when(F.size(found) > 0, gaps).otherwise(found),
            lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")),
        )

    found = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    return F.transform(let(found, with_gaps), describe)


def _looks_random(value: Column) -> Column:
    is_varied = F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & is_varied
    )


def _with_offsets(matches: DataFrame) -> DataFrame:
    """Offsets are running sums. Matches that are too short take up room before they are dropped."""
    so_far = Window.partitionBy("key", "detector").orderBy("ordinal")
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum(F.expr("gap + length")).over(so_far))
        .withColumn("start", F.col("end") - F.col("length"))
        .where("value_hash IS NOT NULL")
    )


def _compute_ownership_counts(matches: DataFrame) -> DataFrame:
    """Counted in steps, each combined before its shuffle, so no value gathers its holders."""
    return (
        matches.where("value_hash IS NOT NULL")
        .select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
